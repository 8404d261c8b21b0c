-- uses: graduation_detail
SELECT school_level, academic_year, count(DISTINCT school_code) AS schools, min(event_date) AS first_date,
       max(event_date) AS last_date, count(DISTINCT school_code) FILTER (WHERE month(event_date) = 1) AS jan_schools
FROM graduation_detail WHERE NOT rehearsal GROUP BY 1, 2
