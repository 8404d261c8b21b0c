-- uses: weather_history
WITH days AS (
    SELECT tm AS date, CASE WHEN sumRn > 0 THEN 'rain' ELSE 'dry' END AS day_class, coalesce(sumRn, 0) AS rain
    FROM weather_typed WHERE stn_id = 108 AND tm IS NOT NULL
), sold AS (SELECT * FROM days WHERE date IN (SELECT saleDate FROM auction_lots))
SELECT s.day_class, count(*) AS days,
       (SELECT CASE WHEN sum(l.totQty) = 0 THEN NULL ELSE sum(l.totAmt)::DOUBLE / sum(l.totQty) END
        FROM auction_lots l JOIN sold s2 ON l.saleDate = s2.date WHERE s2.day_class = s.day_class) AS unit_price,
       avg(s.rain) AS mean_rain
FROM sold s GROUP BY s.day_class
