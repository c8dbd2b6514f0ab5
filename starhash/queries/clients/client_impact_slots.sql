-- uses: event_facts
SELECT slot, count(*) AS impacted_clients, count(*) FILTER (n >= 2) AS retrying_clients
FROM (SELECT slot, subscriber, count(*) AS n FROM event_facts WHERE failed GROUP BY ALL)
GROUP BY slot
