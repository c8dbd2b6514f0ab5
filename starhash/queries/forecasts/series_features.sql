-- Lags, means and targets within each offer_code of whatever the statement calls series_rows.
WITH units AS (
    SELECT *, (revenue * 100)::BIGINT AS cents, (failure_rate * 10000)::BIGINT AS points
    FROM series_rows
)
SELECT offer_code, slot,
    lead(slot) OVER w AS target_slot,
    CASE
        WHEN slot BETWEEN '2026-07-08 12:00:00' AND '2026-07-09 11:30:00'
            THEN 'validation_retrospective'
        WHEN slot <= '2026-07-25 23:59:59' THEN 'calibration'
        ELSE 'test_aveugle'
    END AS period_type,
    hour(slot)::INTEGER AS hour_of_day,
    (isodow(slot) - 1)::INTEGER AS day_of_week,
    (isodow(slot) > 5)::INTEGER AS is_weekend,
    lag(revenue, 2) OVER w AS revenue_lag_1h,
    lag(revenue, 4) OVER w AS revenue_lag_2h,
    lag(revenue, 48) OVER w AS revenue_lag_24h,
    sum(cents) OVER three_hours / 600 AS revenue_mean_3h,
    sum(cents) OVER six_hours / 1200 AS revenue_mean_6h,
    lead(revenue) OVER w AS revenue_target,
    lag(transactions::DOUBLE, 2) OVER w AS transactions_lag_1h,
    lag(transactions::DOUBLE, 4) OVER w AS transactions_lag_2h,
    lag(transactions::DOUBLE, 48) OVER w AS transactions_lag_24h,
    sum(transactions) OVER three_hours / 6 AS transactions_mean_3h,
    sum(transactions) OVER six_hours / 12 AS transactions_mean_6h,
    lead(transactions::DOUBLE) OVER w AS transactions_target,
    lag(failure_rate, 2) OVER w AS failure_rate_lag_1h,
    lag(failure_rate, 4) OVER w AS failure_rate_lag_2h,
    lag(failure_rate, 48) OVER w AS failure_rate_lag_24h,
    sum(points) OVER three_hours / 60000 AS failure_rate_mean_3h,
    sum(points) OVER six_hours / 120000 AS failure_rate_mean_6h,
    lead(failure_rate) OVER w AS failure_rate_target
FROM units
WINDOW w AS (PARTITION BY offer_code ORDER BY slot),
    three_hours AS (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    six_hours AS (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY row_number() OVER w > 48 AND target_slot IS NOT NULL
