WITH base AS (SELECT *, strftime(saleDate, '%Y-%m') AS month FROM auction_lots WHERE saleDate IS NOT NULL AND avgAmt IS NOT NULL),
med AS (SELECT pumName, month, quantile_cont(avgAmt, 0.5) AS median_amt FROM base GROUP BY 1, 2)
SELECT b.saleDate, b.pumName, b.goodName, b.lvNm, b.avgAmt, b.totQty, m.median_amt, b.avgAmt / m.median_amt AS ratio
FROM base b JOIN med m USING (pumName, month) WHERE b.avgAmt > 10 * m.median_amt
