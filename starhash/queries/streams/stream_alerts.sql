-- uses: forecast_dataset
WITH units AS (
    SELECT slot, slot::TIME AS half_hour, revenue, failure_rate,
        (revenue * 100)::BIGINT AS cents, (failure_rate * 10000)::BIGINT AS points
    FROM slot_series
), typical AS (
    SELECT half_hour,
        round_even(sum(cents) / count(*), 0) AS usual_cents,
        100 * round_even(sum(points) / (100 * count(*)), 0) AS usual_points
    FROM units
    WHERE slot IN (SELECT slot FROM forecast_dataset WHERE period_type = 'calibration')
    GROUP BY half_hour
), gaps AS (
    SELECT slot,
        revenue AS revenue_actual,
        usual_cents / 100 AS revenue_forecast,
        CASE WHEN usual_cents > 100
            THEN round_even(1000 * (cents - usual_cents) / usual_cents, 0) / 10
            ELSE 0 END AS revenue_gap_pct,
        failure_rate AS failure_rate_actual,
        usual_points / 10000 AS failure_rate_forecast,
        round_even((points - usual_points) / 100, 0) / 100 AS failure_rate_gap
    FROM units
    JOIN typical USING (half_hour)
    WHERE slot >= '2026-07-26'
)
SELECT slot,
    CASE
        WHEN failure_rate_gap < 0.15 THEN 'ca'
        WHEN abs(revenue_gap_pct) < 27.7 THEN 'taux_echec'
        ELSE 'ca_et_taux_echec'
    END AS alert_type,
    * EXCLUDE (slot)
FROM gaps
WHERE abs(revenue_gap_pct) >= 27.7 OR failure_rate_gap >= 0.15
