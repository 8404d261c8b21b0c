SELECT saleDate, flowerGubn, pumName, goodName, lvNm, maxAmt, minAmt, avgAmt, totAmt, totQty, count(*) AS copies
FROM auction_lots GROUP BY ALL HAVING count(*) > 1
