-- uses: weather_history
WITH sales AS (
    SELECT saleDate AS sale_date, CASE WHEN sum(totQty) = 0 THEN NULL ELSE sum(totAmt)::DOUBLE / sum(totQty) END AS unit_price
    FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY 1
), readings AS (SELECT date AS temp_date, avg_temp FROM daily_avg_temp WHERE date IS NOT NULL AND avg_temp IS NOT NULL)
SELECT s.sale_date, s.unit_price, r.temp_date, r.avg_temp, (s.sale_date - r.temp_date)::INTEGER AS lag_days
FROM sales s ASOF LEFT JOIN readings r ON s.sale_date >= r.temp_date
