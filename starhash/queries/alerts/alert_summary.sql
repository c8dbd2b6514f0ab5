-- uses: assessed_baseline
SELECT period_type,
    count(*) AS slots,
    count(alert_type) AS alerts,
    count(*) FILTER (alert_type = 'ca') AS revenue_alerts,
    count(*) FILTER (alert_type = 'taux_echec') AS rate_alerts,
    count(*) FILTER (alert_type = 'ca_et_taux_echec') AS both_alerts,
    alerts / 2 AS alert_hours,
    coalesce(sum((revenue_gap * 100)::BIGINT) FILTER (alert_type IS NOT NULL), 0) / 100
        AS cumulated_gap,
    count(*) FILTER (revenue_outside = 1) AS outside_slots
FROM assessed_baseline
GROUP BY period_type
