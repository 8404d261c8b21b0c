SELECT isodow(saleDate)::INTEGER AS weekday, flowerGubn AS flower_gubn, count(*) AS lots, count(DISTINCT saleDate) AS sale_days,
       CASE WHEN sum(totQty) = 0 OR sum(totAmt) = 0 THEN NULL ELSE sum(totAmt)::DOUBLE / sum(totQty) END AS unit_price
FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY 1, 2
