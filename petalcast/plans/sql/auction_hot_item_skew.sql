WITH per_item AS (
    SELECT saleDate, pumName, count(*) AS n, sum(totAmt) AS amt FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY saleDate ORDER BY n DESC, pumName ASC) AS r,
           sum(n) OVER (PARTITION BY saleDate) AS lots, sum(amt) OVER (PARTITION BY saleDate) AS day_amt
    FROM per_item
)
SELECT saleDate AS sale_date, CAST(lots AS BIGINT) AS lots, pumName AS top_item, n::DOUBLE / lots AS top_share,
       CASE WHEN day_amt IS NULL OR day_amt = 0 THEN NULL ELSE coalesce(amt, 0)::DOUBLE / day_amt END AS top_amt_share
FROM ranked WHERE r = 1
