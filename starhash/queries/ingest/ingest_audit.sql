-- uses: distinct_records as raw_rows, typed_rows
WITH valid AS (SELECT * FROM typed_rows WHERE event_time IS NOT NULL)
SELECT
    (SELECT count(DISTINCT source_file) FROM cdr_records) AS file_count,
    (SELECT count(*) FROM cdr_records) AS rows_read,
    (SELECT count(*) FROM cdr_records) - (SELECT count(*) FROM typed_rows) AS repeats_dropped,
    (SELECT count(*) FROM typed_rows WHERE event_time IS NULL) AS invalid_times,
    count(*) AS events,
    count(*) FILTER (raw_price <> '' AND price IS NULL) AS unparsed_prices,
    count(*) FILTER (raw_code <> '' AND result_code IS NULL) AS unparsed_codes,
    count(DISTINCT raw_subscriber) AS subscribers_before,
    count(DISTINCT subscriber) AS subscribers_after,
    (SELECT max(numbers)
        FROM (SELECT count(DISTINCT raw_subscriber) AS numbers FROM valid GROUP BY subscriber)
    ) AS max_numbers_per_pseudonym,
    max(subscriber) AS last_pseudonym
FROM valid
