-- uses: weather_history, typed_event_list
WITH sales AS (
    SELECT saleDate AS date, sum(totAmt)::DOUBLE / sum(totQty) AS price FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY 1
), temp_mart AS (
    SELECT w.date FROM daily_avg_temp w JOIN sales s ON s.date = w.date
), ev AS (
    SELECT event_date FROM typed_event_list
    WHERE (event_name <> '졸업식' OR event_count >= 100) AND event_date < DATE '2024-01-14'
), s2 AS (SELECT saleDate, totQty FROM auction_lots GROUP BY saleDate, totQty),
event_mart AS (
    SELECT coalesce(s2.saleDate, ev.event_date) AS date FROM s2 FULL JOIN ev ON s2.saleDate = ev.event_date
)
SELECT 'daily_avg_temp' AS mart, count(*) AS rows, min(date) AS min_date, max(date) AS max_date FROM daily_avg_temp
UNION ALL
SELECT 'daily_price_and_temp', count(*), min(date), max(date) FROM temp_mart
UNION ALL
SELECT 'daily_price_and_event_list', count(*), min(date), max(date) FROM event_mart
