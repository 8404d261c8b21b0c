SELECT DISTINCT regexp_replace(office_code, '^\s+|\s+$', '', 'g') AS office_code,
       regexp_replace(school_code, '^\s+|\s+$', '', 'g') AS school_code, '20240201' AS from_ymd, '20240229' AS to_ymd
FROM school_codes
WHERE regexp_replace(office_code, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(school_code, '^\s+|\s+$', '', 'g') <> ''
