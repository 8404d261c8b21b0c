WITH daily AS (
    SELECT pumName AS pum_name, saleDate AS sale_date,
           CASE WHEN sum(totQty) = 0 THEN NULL ELSE sum(totAmt)::DOUBLE / sum(totQty) END AS unit_price
    FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY 1, 2
)
SELECT pum_name, strftime(sale_date, '%Y-%m') AS month, count(*) AS days, avg(unit_price) AS mean_price,
       CASE WHEN count(*) < 2 THEN NULL ELSE stddev_samp(unit_price) END AS stddev_price,
       CASE WHEN count(*) < 2 OR avg(unit_price) = 0 THEN NULL ELSE stddev_samp(unit_price) / avg(unit_price) END AS cv
FROM daily WHERE unit_price IS NOT NULL GROUP BY 1, 2
