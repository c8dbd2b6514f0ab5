-- Every baseline alert twice: described at its slot, and at its target slot.
-- uses: assessed_baseline, slot_dominant_cause, client_impact_slots
WITH raised AS (
    SELECT *, unnest(['slot', 'target_slot']) AS described_at, unnest([slot, target_slot]) AS seen
    FROM assessed_baseline
    WHERE alert_type IS NOT NULL
)
SELECT described_at,
    strftime(raised.slot, '%Y-%m-%dT%H:%M:%S') || '_' || period_type || '_' || alert_type
        AS alert_id,
    raised.slot, period_type, alert_type, revenue_gap_pct, revenue_gap,
    coalesce(failures, 0) AS failures,
    coalesce(impacted_clients, 0) AS impacted_clients,
    coalesce(retrying_clients, 0) AS retrying_clients,
    coalesce(dominant_cause, 'aucun echec identifie sur ce creneau') AS dominant_cause,
    coalesce(cause_share_pct, 0) AS cause_share_pct,
    revenue_outside, failure_rate_actual, failure_rate_forecast, failure_rate_gap
FROM raised
LEFT JOIN slot_dominant_cause ON slot_dominant_cause.slot = seen
LEFT JOIN client_impact_slots ON client_impact_slots.slot = seen
