-- uses: filled_records as raw_rows, typed_rows
WITH marked AS (
    SELECT source_file, event_time,
        event_time IS NOT NULL AND 1 = row_number() OVER (
            PARTITION BY raw_time, service_class, raw_subscriber, offer, raw_price, raw_code, msg,
                short_code, params
            ORDER BY source_file
        ) AS added
    FROM typed_rows
)
SELECT source_file,
    count(*) AS rows_read,
    count(*) FILTER (event_time IS NULL) AS rows_rejected,
    count(*) FILTER (added) AS rows_added,
    count(*) FILTER (event_time IS NOT NULL AND NOT added) AS rows_repeated,
    min(event_time) FILTER (added) AS first_event,
    max(event_time) FILTER (added) AS last_event
FROM marked
GROUP BY source_file
