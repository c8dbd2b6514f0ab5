-- uses: offers_daily
WITH earlier AS (
    SELECT event_time::DATE AS event_date, offer AS offer_code, count(*) AS previous_transactions
    FROM typed_rows
    WHERE first_delivery < 'cdr_20260726' AND event_type LIKE 'transaction%'
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN previous_transactions IS NULL THEN 'inserted'
        WHEN previous_transactions = transactions THEN 'kept'
        ELSE 'updated'
    END AS outcome
FROM offers_daily
LEFT JOIN earlier USING (event_date, offer_code)
