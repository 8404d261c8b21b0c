-- uses: weather_history
SELECT date, avg_temp FROM daily_avg_temp
