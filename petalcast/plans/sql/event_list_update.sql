-- uses: typed_graduation_counts, graduation_detail, graduation_counts_run, typed_event_list
WITH stored AS (
    SELECT event_date, event_name, event_count FROM (
        SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY event_name ASC NULLS LAST, event_count DESC) AS rn
        FROM typed_event_list WHERE event_date IS NOT NULL AND event_count > 0)
    WHERE rn = 1
)
SELECT event_date, event_name, event_count FROM stored
UNION ALL
SELECT date, '졸업식', event_count FROM run_counts WHERE event_count > 0 AND date NOT IN (SELECT event_date FROM stored)
