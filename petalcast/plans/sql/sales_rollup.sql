WITH base AS (SELECT year(saleDate)::INTEGER AS y, month(saleDate)::INTEGER AS m, flowerGubn AS g, totAmt, totQty
              FROM auction_lots WHERE saleDate IS NOT NULL)
SELECT 'category' AS level, y AS year, m AS month, g AS flower_gubn, count(*) AS lots,
       CAST(sum(totAmt) AS BIGINT) AS tot_amt, CAST(sum(totQty) AS BIGINT) AS tot_qty FROM base GROUP BY y, m, g
UNION ALL
SELECT 'month', y, m, NULL, count(*), CAST(sum(totAmt) AS BIGINT), CAST(sum(totQty) AS BIGINT) FROM base GROUP BY y, m
UNION ALL
SELECT 'year', y, NULL, NULL, count(*), CAST(sum(totAmt) AS BIGINT), CAST(sum(totQty) AS BIGINT) FROM base GROUP BY y
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), CAST(sum(totAmt) AS BIGINT), CAST(sum(totQty) AS BIGINT) FROM base
