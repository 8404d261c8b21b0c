WITH days AS (SELECT DISTINCT pumName, saleDate FROM auction_lots WHERE saleDate IS NOT NULL)
SELECT d.pumName AS pum_name, d.saleDate AS sale_date, count(DISTINCT l.saleDate) AS days_in_window,
       CASE WHEN sum(l.totQty) = 0 OR sum(l.totAmt) = 0 THEN NULL ELSE sum(l.totAmt)::DOUBLE / sum(l.totQty) END AS ma7_price
FROM days d JOIN auction_lots l
  ON l.pumName = d.pumName AND l.saleDate BETWEEN d.saleDate - INTERVAL 6 DAY AND d.saleDate
GROUP BY 1, 2
