-- uses: delivered_records as raw_rows, typed_rows
SELECT raw_time AS event_time, service_class, subscriber, offer, raw_price AS price,
    raw_code AS result_code, msg, short_code, params, source_file, 'bad_time' AS reason
FROM typed_rows
WHERE typed_rows.event_time IS NULL
