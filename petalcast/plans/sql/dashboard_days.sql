-- uses: weather_history, typed_event_list
WITH prices AS (
    SELECT saleDate AS date, sum(totAmt)::DOUBLE / sum(totQty) AS price FROM auction_lots
    WHERE saleDate IN (SELECT date FROM daily_avg_temp) GROUP BY 1
), revenue AS (
    SELECT saleDate AS date, CAST(sum(amt) AS BIGINT) AS tot_amt
    FROM (SELECT saleDate, totQty, sum(totAmt) AS amt FROM auction_lots GROUP BY ALL) GROUP BY 1
), ev AS (
    SELECT DISTINCT event_date AS date, event_name,
           CASE WHEN event_name = '졸업식' THEN event_count * 5 ELSE event_count * 5000 END AS weight
    FROM typed_event_list
    WHERE (event_name <> '졸업식' OR event_count >= 100) AND event_date < DATE '2024-01-14'
), events AS (
    SELECT date, list_sort(list(DISTINCT event_name)) AS names, CAST(sum(weight) AS BIGINT) AS weight FROM ev GROUP BY 1
), days AS (
    SELECT date FROM daily_avg_temp UNION SELECT saleDate FROM auction_lots UNION SELECT date FROM ev
)
SELECT d.date, t.avg_temp AS avg_temperature, p.price AS avg_price_per_quantity, r.tot_amt,
       coalesce(e.names, []) AS event_names, e.weight AS event_weight
FROM days d LEFT JOIN daily_avg_temp t USING (date) LEFT JOIN prices p USING (date) LEFT JOIN revenue r USING (date)
LEFT JOIN events e USING (date) WHERE d.date IS NOT NULL
