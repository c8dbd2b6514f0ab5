-- Events with the columns that most statements group, filter and sum by.
-- uses: clean_events
SELECT *,
    event_time::DATE AS event_date,
    time_bucket(INTERVAL 30 MINUTE, event_time) AS slot,
    error_description AS cause,
    event_type = 'transaction_success' AS succeeded,
    event_type = 'transaction_failed' AS failed,
    succeeded OR failed AS is_transaction,
    CASE WHEN succeeded THEN coalesce(price::VARCHAR::DECIMAL(25, 10), 0) * 100 ELSE 0 END AS cents
FROM clean_events
