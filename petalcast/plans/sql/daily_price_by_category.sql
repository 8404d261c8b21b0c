SELECT saleDate AS sale_date, flowerGubn AS flower_gubn, count(*) AS lots, CAST(sum(totAmt) AS BIGINT) AS tot_amt,
       CAST(sum(totQty) AS BIGINT) AS tot_qty,
       CASE WHEN sum(totQty) = 0 THEN NULL ELSE sum(totAmt)::DOUBLE / sum(totQty) END AS unit_price
FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY saleDate, flowerGubn
