WITH daily AS (
    SELECT pumName AS pum_name, saleDate AS sale_date,
           CASE WHEN sum(totQty) = 0 THEN NULL ELSE sum(totAmt)::DOUBLE / sum(totQty) END AS unit_price
    FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY 1, 2
), with_prev AS (
    SELECT d.*, (SELECT max(p.sale_date) FROM daily p WHERE p.pum_name = d.pum_name AND p.sale_date < d.sale_date) AS prev_date
    FROM daily d
)
SELECT w.pum_name, w.sale_date, w.unit_price, w.prev_date, p.unit_price AS prev_price,
       CASE WHEN p.unit_price IS NULL OR p.unit_price = 0 OR w.unit_price IS NULL THEN NULL ELSE w.unit_price / p.unit_price - 1 END AS change
FROM with_prev w LEFT JOIN daily p ON p.pum_name = w.pum_name AND p.sale_date = w.prev_date
