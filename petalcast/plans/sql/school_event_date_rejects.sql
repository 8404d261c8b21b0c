SELECT landed_month, office_code, school_code, event_ymd, event_name,
       CASE WHEN event_ymd IS NULL OR event_ymd = '' THEN 'missing'
            WHEN NOT regexp_full_match(event_ymd, '[0-9]{8}') OR TRY_STRPTIME(event_ymd, '%Y%m%d') IS NULL THEN 'malformed'
            ELSE 'outside_month' END AS reason
FROM school_events
WHERE event_ymd IS NULL OR event_ymd = '' OR NOT regexp_full_match(event_ymd, '[0-9]{8}')
   OR TRY_STRPTIME(event_ymd, '%Y%m%d') IS NULL
   OR strftime(strptime(event_ymd, '%Y%m%d'), '%Y-%m') <> landed_month
