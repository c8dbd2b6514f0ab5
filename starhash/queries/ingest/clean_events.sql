-- uses: distinct_records as raw_rows, enriched_rows
SELECT * EXCLUDE (raw_subscriber) FROM enriched_rows WHERE event_time IS NOT NULL
