-- uses: weather_history
WITH known AS (SELECT date, avg_temp FROM daily_avg_temp WHERE date IS NOT NULL AND avg_temp IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS date FROM (SELECT min(date) lo, max(date) hi FROM known) s,
         generate_series(s.lo, s.hi, INTERVAL 1 DAY) t(d) WHERE s.lo IS NOT NULL),
around AS (
    SELECT d.date, k.avg_temp AS v,
           (SELECT max(date) FROM known WHERE date < d.date) AS pd,
           (SELECT min(date) FROM known WHERE date > d.date) AS nd
    FROM days d LEFT JOIN known k ON k.date = d.date
)
SELECT a.date,
       CASE WHEN a.v IS NOT NULL THEN a.v
            ELSE p.avg_temp + (n.avg_temp - p.avg_temp) * (a.date - a.pd)::DOUBLE / (a.nd - a.pd) END AS avg_temp,
       a.v IS NULL AS filled
FROM around a LEFT JOIN known p ON p.date = a.pd LEFT JOIN known n ON n.date = a.nd
