WITH k AS (
    SELECT *, regexp_replace(office_code, '^\s+|\s+$', '', 'g') AS o, regexp_replace(school_code, '^\s+|\s+$', '', 'g') AS s
    FROM school_codes
), f AS (
    SELECT office_code, school_code, school_name, list_filter([
        CASE WHEN count(*) OVER (PARTITION BY o, s) > 1 THEN 'duplicate' END,
        CASE WHEN office_code <> o OR school_code <> s THEN 'whitespace' END,
        CASE WHEN NOT regexp_full_match(s, '[0-9]{7}') THEN 'bad_school_code' END,
        CASE WHEN NOT regexp_full_match(o, '[A-Z][0-9]{2}') THEN 'bad_office_code' END,
        CASE WHEN school_name IS NULL OR school_name = '' THEN 'missing_name' END], lambda x: x IS NOT NULL) AS issues
    FROM k
)
SELECT * FROM f WHERE len(issues) > 0
