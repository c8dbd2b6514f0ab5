-- The figures that stream_client_impact estimates.
-- uses: event_facts
SELECT slot, count(DISTINCT subscriber) AS impacted_clients,
    min(event_time) AS first_failure, max(event_time) AS last_failure
FROM event_facts
WHERE failed
GROUP BY slot
