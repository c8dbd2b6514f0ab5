-- uses: baseline_forecast
WITH pairs AS (
    SELECT period_type,
        unnest(['revenue', 'transactions', 'failure_rate']) AS series,
        unnest([revenue_actual, transactions_actual, failure_rate_actual]) AS actual,
        unnest([revenue_forecast, transactions_forecast, failure_rate_forecast]) AS forecast
    FROM baseline_forecast
), centred AS (
    SELECT *, actual - avg(actual) OVER (PARTITION BY series, period_type) AS deviation FROM pairs
)
SELECT series, period_type, count(*) AS slots,
    avg(abs(actual - forecast)) AS mae,
    sqrt(avg((actual - forecast) ** 2)) AS rmse,
    CASE WHEN count(DISTINCT actual) > 1
        THEN 1 - sum((actual - forecast) ** 2) / sum(deviation ** 2) END AS r2
FROM centred
GROUP BY series, period_type
