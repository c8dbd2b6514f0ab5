SELECT * REPLACE (coalesce(subscriber, '') AS subscriber) FROM cdr_records
