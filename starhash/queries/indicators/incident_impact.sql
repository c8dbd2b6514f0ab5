-- uses: event_facts
WITH inside AS (
    SELECT * FROM incident_log LEFT JOIN event_facts ON event_time BETWEEN starts_at AND ends_at
), leaders AS (
    SELECT DISTINCT ON (incident_id) incident_id, cause AS dominant_cause
    FROM inside
    WHERE failed
    GROUP BY incident_id, cause
    ORDER BY count(*) DESC, cause
)
SELECT incident_id, incident_name,
    count(event_time) AS events,
    count(*) FILTER (is_transaction) AS transactions,
    count(*) FILTER (failed) AS failures,
    round_even(coalesce(sum(cents), 0), 0)::BIGINT / 100 AS revenue,
    count(DISTINCT subscriber) FILTER (failed) AS impacted_clients,
    dominant_cause
FROM inside
LEFT JOIN leaders USING (incident_id)
GROUP BY incident_id, incident_name, dominant_cause
