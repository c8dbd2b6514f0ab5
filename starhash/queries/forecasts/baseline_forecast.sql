-- uses: forecast_dataset
SELECT d.slot, target_slot, period_type,
    target.revenue AS revenue_actual,
    earlier.revenue AS revenue_forecast,
    ((target.revenue * 100)::BIGINT - (earlier.revenue * 100)::BIGINT) / 100 AS revenue_gap,
    target.transactions::DOUBLE AS transactions_actual,
    earlier.transactions::DOUBLE AS transactions_forecast,
    transactions_actual - transactions_forecast AS transactions_gap,
    target.failure_rate AS failure_rate_actual,
    round_even((earlier.failure_rate * 10000)::BIGINT / 100, 0) / 100 AS failure_rate_forecast,
    round_even(((failure_rate_actual - failure_rate_forecast) * 10000)::BIGINT / 100, 0) / 100
        AS failure_rate_gap
FROM forecast_dataset d
JOIN slot_series target ON target.slot = target_slot
JOIN slot_series earlier ON earlier.slot_index = target.slot_index - 48
