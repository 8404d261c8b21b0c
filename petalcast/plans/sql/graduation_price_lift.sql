-- uses: graduation_detail
WITH per_day AS (
    SELECT office_code, year(event_date) AS year, event_date, count(*) AS peak_entries
    FROM graduation_detail WHERE strftime(event_date, '%Y-%m') = landed_month AND NOT rehearsal GROUP BY 1, 2, 3
), peaks AS (
    SELECT office_code, year, event_date AS peak_date, peak_entries FROM (
        SELECT *, row_number() OVER (PARTITION BY office_code, year ORDER BY peak_entries DESC, event_date ASC) AS r FROM per_day)
    WHERE r = 1
), g AS (
    SELECT p.office_code, p.year, p.peak_date, p.peak_entries, l.pumName AS pum_name,
           sum(l.totAmt) FILTER (WHERE l.saleDate BETWEEN p.peak_date - 7 AND p.peak_date + 6) AS sa,
           sum(l.totQty) FILTER (WHERE l.saleDate BETWEEN p.peak_date - 7 AND p.peak_date + 6) AS sq,
           sum(l.totAmt) FILTER (WHERE l.saleDate BETWEEN p.peak_date - 35 AND p.peak_date - 22) AS ba,
           sum(l.totQty) FILTER (WHERE l.saleDate BETWEEN p.peak_date - 35 AND p.peak_date - 22) AS bq
    FROM peaks p JOIN auction_lots l
      ON l.saleDate BETWEEN p.peak_date - 7 AND p.peak_date + 6 OR l.saleDate BETWEEN p.peak_date - 35 AND p.peak_date - 22
    GROUP BY 1, 2, 3, 4, 5
), q AS (
    SELECT office_code, year::INTEGER AS year, peak_date, peak_entries, pum_name,
           CASE WHEN sq = 0 THEN NULL ELSE sa::DOUBLE / sq END AS season_price,
           CASE WHEN bq = 0 THEN NULL ELSE ba::DOUBLE / bq END AS baseline_price
    FROM g
)
SELECT *, CASE WHEN season_price IS NULL OR baseline_price IS NULL OR baseline_price = 0 THEN NULL
               ELSE season_price / baseline_price - 1 END AS lift
FROM q
