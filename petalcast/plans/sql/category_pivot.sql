SELECT saleDate AS sale_date,
       CASE WHEN count(*) FILTER (WHERE flowerGubn = 1) = 0 THEN 0 ELSE CAST(sum(totAmt) FILTER (WHERE flowerGubn = 1) AS BIGINT) END AS amt_1,
       CASE WHEN count(*) FILTER (WHERE flowerGubn = 2) = 0 THEN 0 ELSE CAST(sum(totAmt) FILTER (WHERE flowerGubn = 2) AS BIGINT) END AS amt_2,
       CASE WHEN count(*) FILTER (WHERE flowerGubn = 3) = 0 THEN 0 ELSE CAST(sum(totAmt) FILTER (WHERE flowerGubn = 3) AS BIGINT) END AS amt_3,
       CASE WHEN count(*) FILTER (WHERE flowerGubn = 4) = 0 THEN 0 ELSE CAST(sum(totAmt) FILTER (WHERE flowerGubn = 4) AS BIGINT) END AS amt_4,
       CAST(sum(totAmt) AS BIGINT) AS amt_total
FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY saleDate
