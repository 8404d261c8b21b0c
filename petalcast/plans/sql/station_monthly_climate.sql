-- uses: weather_history
SELECT stn_id, strftime(tm, '%Y-%m') AS month, count(*) AS days, count(avgTa) AS temp_days, avg(avgTa) AS mean_temp,
       min(minTa) AS min_temp, max(maxTa) AS max_temp, sum(coalesce(sumRn, 0)) AS rain
FROM weather_typed WHERE tm IS NOT NULL GROUP BY 1, 2
