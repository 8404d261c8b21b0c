-- uses: typed_graduation_counts, graduation_detail, graduation_counts_run
SELECT date, event_count FROM run_counts
