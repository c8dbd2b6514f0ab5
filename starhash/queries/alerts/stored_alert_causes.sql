-- uses: event_facts
WITH counts AS (
    SELECT alert_id, cause, count(*) AS n
    FROM alert_store a
    JOIN event_facts ON event_time >= a.slot AND event_time < a.slot + INTERVAL 30 MINUTE
    WHERE failed
    GROUP BY ALL
), recounted AS (
    SELECT alert_id, slot, alert_status, dominant_cause AS stored_cause,
        coalesce(sum(n), 0)::BIGINT AS failures,
        coalesce(first(cause ORDER BY n DESC, cause), 'aucun echec identifie sur ce creneau')
            AS found_cause,
        coalesce(round_even(1000 * max(n) / sum(n), 0) / 10, 0) AS share
    FROM alert_store
    LEFT JOIN counts USING (alert_id)
    GROUP BY ALL
)
SELECT alert_id, slot, alert_status, failures, found_cause AS dominant_cause,
    share AS cause_share_pct, stored_cause IS DISTINCT FROM found_cause AS cause_changed
FROM recounted
