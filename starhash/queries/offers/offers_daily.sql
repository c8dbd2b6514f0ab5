-- uses: event_facts
SELECT event_date, offer AS offer_code, offer_name,
    count(*) AS transactions,
    count(*) FILTER (succeeded) AS successes,
    count(*) FILTER (failed) AS failures,
    round_even(10000 * successes / transactions, 0) / 10000 AS success_rate,
    round_even(sum(cents), 0)::BIGINT / 100 AS revenue
FROM event_facts
WHERE is_transaction
GROUP BY event_date, offer, offer_name
