-- uses: offer_day_over_day
WITH gaps AS (
    SELECT *,
        CASE WHEN earlier_cents > 100 THEN round_even(1000 * gap_cents / earlier_cents, 0) / 10
            ELSE 0 END AS revenue_gap_pct,
        round_even(gap_points / 100, 0) / 100 AS failure_rate_gap,
        abs(revenue_gap_pct) >= 27.7 AS by_revenue,
        failure_rate_gap >= 0.15 AS by_rate
    FROM offer_day_over_day
), described AS (
    SELECT offer AS offer_code, slot,
        count(DISTINCT subscriber) AS clients,
        first(cause ORDER BY n DESC, cause) AS dominant_cause
    FROM (SELECT *, count(*) OVER (PARTITION BY offer, slot, cause) AS n FROM event_facts)
    WHERE failed
    GROUP BY offer, slot
)
SELECT offer_code, slot,
    CASE WHEN NOT by_rate THEN 'ca' WHEN by_revenue THEN 'ca_et_taux_echec' ELSE 'taux_echec' END
        AS alert_type,
    gap_cents / 100 AS revenue_gap, revenue_gap_pct, failure_rate_gap, failures,
    coalesce(clients, 0) AS impacted_clients, dominant_cause
FROM gaps
LEFT JOIN described USING (offer_code, slot)
WHERE by_revenue OR by_rate
