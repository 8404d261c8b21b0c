-- uses: weather_history
WITH spans AS (
    SELECT stn_id, strptime(min(start_dt), '%Y%m%d')::DATE AS lo, strptime(max(end_dt), '%Y%m%d')::DATE AS hi
    FROM weather_pages GROUP BY stn_id
), days AS (SELECT s.stn_id, CAST(d AS DATE) AS date FROM spans s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) t(d))
SELECT d.stn_id, d.date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM weather_typed w WHERE w.stn_id = d.stn_id AND w.tm = d.date) THEN 'no_row'
            ELSE 'no_temp' END AS reason
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM weather_typed w WHERE w.stn_id = d.stn_id AND w.tm = d.date AND w.avgTa IS NOT NULL)
