WITH span AS (SELECT min(saleDate) AS lo, max(saleDate) AS hi FROM auction_lots),
days AS (SELECT CAST(d AS DATE) AS date FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(d) WHERE span.lo IS NOT NULL)
SELECT date, isodow(date)::INTEGER AS weekday FROM days
WHERE date NOT IN (SELECT saleDate FROM auction_lots WHERE saleDate IS NOT NULL)
