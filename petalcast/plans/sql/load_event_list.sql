-- uses: typed_event_list
SELECT event_date, event_name, event_count FROM typed_event_list
