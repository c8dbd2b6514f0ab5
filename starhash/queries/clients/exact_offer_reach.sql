-- The counts that approx_offer_reach estimates.
-- uses: event_facts
SELECT offer AS offer_code, coalesce(event_date::VARCHAR, 'all') AS span,
    count(*) AS transactions,
    count(DISTINCT subscriber) AS trying_clients,
    count(DISTINCT subscriber) FILTER (failed) AS impacted_clients
FROM event_facts
WHERE is_transaction AND offer <> ''
GROUP BY GROUPING SETS ((offer, event_date), (offer))
