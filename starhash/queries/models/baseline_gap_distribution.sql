-- uses: fold_rows, baseline_forecast
WITH gaps AS (
    SELECT round_even(10000 * (revenue_gap * 100)::BIGINT / (revenue_forecast * 100)::BIGINT, 0)
        / 100 AS gap
    FROM fold_rows
    JOIN baseline_forecast USING (slot)
    WHERE scheme = 'holdout' AND is_test AND revenue_forecast > 1
), statistics AS (
    SELECT count(*)::DOUBLE AS count, avg(gap) AS mean, stddev_samp(gap) AS std, min(gap) AS min,
        quantile_cont(gap, 0.25) AS p25,
        quantile_cont(gap, 0.50) AS p50,
        quantile_cont(gap, 0.75) AS p75,
        max(gap) AS max,
        quantile_cont(abs(gap), 0.50) AS abs_p50,
        quantile_cont(abs(gap), 0.75) AS abs_p75,
        quantile_cont(abs(gap), 0.80) AS abs_p80,
        quantile_cont(abs(gap), 0.85) AS abs_p85,
        quantile_cont(abs(gap), 0.90) AS abs_p90,
        quantile_cont(abs(gap), 0.95) AS abs_p95,
        quantile_cont(abs(gap), 0.99) AS abs_p99
    FROM gaps
)
SELECT * FROM statistics UNPIVOT INCLUDE NULLS (stat_value FOR statistic IN (COLUMNS(*)))
