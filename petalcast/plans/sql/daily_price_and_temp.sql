-- uses: weather_history
WITH sales AS (
    SELECT saleDate AS date, sum(totAmt)::DOUBLE / sum(totQty) AS avg_price_per_quantity
    FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY saleDate
)
SELECT w.date, w.avg_temp AS avg_temperature, s.avg_price_per_quantity
FROM daily_avg_temp w JOIN sales s ON s.date = w.date
