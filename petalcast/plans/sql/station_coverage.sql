-- uses: weather_history
WITH req AS (
    SELECT DISTINCT stn_id, substr(start_dt, 1, 4) || '-' || substr(start_dt, 5, 2) AS month, start_dt, end_dt FROM weather_pages
), asked AS (
    SELECT stn_id, month, CAST(sum(strptime(end_dt, '%Y%m%d')::DATE - strptime(start_dt, '%Y%m%d')::DATE + 1) AS BIGINT) AS requested_days
    FROM req GROUP BY 1, 2
), resp AS (
    SELECT stn_id, substr(start_dt, 1, 4) || '-' || substr(start_dt, 5, 2) AS month, count(*) AS responses,
           CAST(count(*) FILTER (WHERE status_code = 200 AND
                CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.response.body.items.item')) END = 'ARRAY') AS BIGINT)
               AS usable_responses
    FROM weather_pages GROUP BY 1, 2
), temps AS (
    SELECT stn_id, strftime(tm, '%Y-%m') AS month, count(*) AS days_with_temp FROM weather_typed
    WHERE tm IS NOT NULL AND avgTa IS NOT NULL GROUP BY 1, 2
)
SELECT a.stn_id, a.month, a.requested_days, r.responses, r.usable_responses, coalesce(t.days_with_temp, 0) AS days_with_temp,
       coalesce(t.days_with_temp, 0)::DOUBLE / a.requested_days AS coverage
FROM asked a JOIN resp r USING (stn_id, month) LEFT JOIN temps t USING (stn_id, month)
