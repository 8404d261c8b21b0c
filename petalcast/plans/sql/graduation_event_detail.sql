-- uses: graduation_detail
SELECT landed_month, office_code, school_code, event_date, event_name, rehearsal FROM graduation_detail
