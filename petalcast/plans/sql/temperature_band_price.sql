-- uses: weather_history
WITH days AS (
    SELECT date, (floor(avg_temp / 5) * 5)::INTEGER AS band_low FROM daily_avg_temp WHERE date IS NOT NULL AND avg_temp IS NOT NULL
)
SELECT d.band_low, count(DISTINCT d.date) AS days,
       CASE WHEN sum(l.totQty) = 0 THEN NULL ELSE sum(l.totAmt)::DOUBLE / sum(l.totQty) END AS unit_price
FROM days d JOIN auction_lots l ON l.saleDate = d.date GROUP BY 1
