-- uses: baseline_alerts
SELECT *, 'kept' AS outcome FROM alert_store ANTI JOIN baseline_alerts USING (alert_id)
UNION ALL BY NAME
SELECT baseline_alerts.*, alert_status, 'updated' AS outcome
FROM baseline_alerts JOIN alert_store USING (alert_id)
UNION ALL BY NAME
SELECT *, 'active' AS alert_status, 'inserted' AS outcome
FROM baseline_alerts ANTI JOIN alert_store USING (alert_id)
