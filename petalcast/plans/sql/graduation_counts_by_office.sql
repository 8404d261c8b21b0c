-- uses: graduation_detail
SELECT office_code, event_date, count(*) AS entries, count(DISTINCT school_code) AS schools
FROM graduation_detail WHERE strftime(event_date, '%Y-%m') = landed_month GROUP BY 1, 2
