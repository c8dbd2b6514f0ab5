-- Every baseline forecast outside calibration, with its alert type or null.
-- uses: baseline_forecast, forecast_confidence
SELECT *,
    CASE WHEN revenue_forecast > 1 THEN round_even(
        1000 * (revenue_gap * 100)::BIGINT / (revenue_forecast * 100)::BIGINT, 0) / 10
    ELSE 0 END AS revenue_gap_pct,
    CASE
        WHEN abs(revenue_gap_pct) >= 27.7 AND failure_rate_gap >= 0.15 THEN 'ca_et_taux_echec'
        WHEN abs(revenue_gap_pct) >= 27.7 THEN 'ca'
        WHEN failure_rate_gap >= 0.15 THEN 'taux_echec'
    END AS alert_type
FROM baseline_forecast
JOIN forecast_confidence USING (slot, period_type)
