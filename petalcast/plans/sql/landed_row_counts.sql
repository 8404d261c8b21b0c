SELECT 'auction_lots' AS source, coalesce(strftime(saleDate, '%Y-%m-%d'), 'none') AS period, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM auction_lots d WHERE d.saleDate IS NOT DISTINCT FROM a.saleDate)) AS distinct_rows
FROM auction_lots a GROUP BY saleDate
UNION ALL
SELECT 'school_events', landed_month, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM school_events d WHERE d.landed_month = s.landed_month))
FROM school_events s GROUP BY landed_month
