-- uses: weather_history
SELECT stn_id, tm AS date, avgTa AS avg_temp, minTa AS min_temp, maxTa AS max_temp, coalesce(sumRn, 0) AS rain
FROM weather_typed WHERE tm IS NOT NULL
