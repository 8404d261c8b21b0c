-- uses: typed_graduation_counts
SELECT date, event_count FROM typed_graduation_counts
