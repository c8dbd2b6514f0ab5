-- uses: readable_lines as raw_rows, enriched_rows
SELECT * EXCLUDE (raw_subscriber) REPLACE (raw_subscriber AS subscriber) FROM enriched_rows
