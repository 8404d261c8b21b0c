WITH g AS (
    SELECT saleDate AS sale_date, pumName AS pum_name,
           sum(totAmt) FILTER (WHERE lvNm = '특') AS ta, sum(totQty) FILTER (WHERE lvNm = '특') AS tq,
           sum(totAmt) FILTER (WHERE lvNm = '하') AS la, sum(totQty) FILTER (WHERE lvNm = '하') AS lq
    FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY 1, 2
), p AS (
    SELECT sale_date, pum_name,
           CASE WHEN ta = 0 OR tq = 0 THEN NULL ELSE ta::DOUBLE / tq END AS top_price,
           CASE WHEN la = 0 OR lq = 0 THEN NULL ELSE la::DOUBLE / lq END AS low_price
    FROM g
)
SELECT sale_date, pum_name, top_price, low_price, top_price / low_price AS spread
FROM p WHERE top_price IS NOT NULL AND low_price IS NOT NULL
