WITH m AS (
  SELECT strftime(saleDate, '%Y-%m') AS month, pumName, sum(totAmt) AS amt, sum(totQty) AS qty
  FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY ALL HAVING sum(totAmt) > 0 AND sum(totQty) > 0),
b AS (
  SELECT pumName, sum(totAmt) AS amt, sum(totQty) AS qty
  FROM auction_lots WHERE year(saleDate) = 2022 GROUP BY ALL HAVING sum(totAmt) > 0 AND sum(totQty) > 0)
SELECT m.month, count(*) AS items, 100 * sum(b.qty * (m.amt / m.qty)) / sum(b.amt) AS price_index,
  sum(b.amt) / (SELECT sum(amt) FROM b) AS basket_share
FROM m JOIN b USING (pumName) GROUP BY m.month
