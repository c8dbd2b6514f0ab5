-- uses: accepted_lines as raw_rows, enriched_rows
SELECT * EXCLUDE (raw_subscriber) FROM enriched_rows
