-- uses: fold_rows, baseline_forecast
WITH tested AS (
    SELECT fold, abs(revenue_gap * 100)::BIGINT AS miss,
        nullif((revenue_lag_1h * 100)::BIGINT, 0) AS base,
        5 * (revenue_actual * 100)::BIGINT / base <= 4 AS is_real,
        5 * (revenue_forecast * 100)::BIGINT / base <= 4 AS is_predicted
    FROM fold_rows
    JOIN baseline_forecast USING (slot)
    JOIN forecast_dataset USING (slot)
    WHERE scheme = 'expanding' AND is_test
)
SELECT fold,
    count(*) FILTER (is_real) AS real_drops,
    count(*) FILTER (is_predicted) AS predicted_drops,
    count(*) FILTER (is_real AND is_predicted) AS caught_drops,
    CASE WHEN real_drops > 0
        THEN round_even(100 * caught_drops / greatest(predicted_drops, 1), 0) / 100
    END AS drop_precision,
    round_even(100 * caught_drops / nullif(real_drops, 0), 0) / 100 AS drop_recall,
    round_even(200 * caught_drops / (nullif(real_drops, 0) + predicted_drops), 0) / 100 AS drop_f1,
    round_even(sum(miss) / count(*), 0) / 100 AS mae
FROM tested
GROUP BY fold
