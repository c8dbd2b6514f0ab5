-- uses: service_series as series_rows, stray_inputs
SELECT slot, period_type,
    max(flag) FILTER (series = 'revenue') AS revenue_outside,
    max(strays) FILTER (series = 'revenue') AS revenue_outside_features,
    max(flag) FILTER (series = 'transactions') AS transactions_outside,
    max(strays) FILTER (series = 'transactions') AS transactions_outside_features,
    max(flag) FILTER (series = 'failure_rate') AS failure_rate_outside,
    max(strays) FILTER (series = 'failure_rate') AS failure_rate_outside_features
FROM stray_inputs
GROUP BY slot, period_type
