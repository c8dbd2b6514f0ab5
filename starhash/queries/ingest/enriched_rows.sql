-- Typed rows with the offer's name and the failure's cause.
-- uses: typed_rows
SELECT event_time, service_class, subscriber, offer, price, result_code, msg, short_code, params,
    event_type,
    CASE WHEN offer <> '' THEN coalesce(offer_name, offer) END AS offer_name,
    CASE
        WHEN event_type <> 'transaction_failed' THEN NULL
        WHEN result_code IS NULL THEN msg
        ELSE coalesce(error_text, 'Code non documente (' || result_code || ')')
    END AS error_description,
    raw_subscriber
FROM typed_rows
LEFT JOIN offer_catalog ON offer = offer_code
LEFT JOIN error_codes ON result_code::VARCHAR = error_code
