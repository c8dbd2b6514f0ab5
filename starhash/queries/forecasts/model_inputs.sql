-- Each model's inputs, in order.
SELECT series, unnest(names) AS feature, generate_subscripts(names, 1)::INTEGER AS feature_position
FROM (VALUES
    ('revenue', [
        'revenue_lag_1h', 'revenue_lag_2h', 'revenue_lag_24h', 'revenue_mean_3h', 'revenue_mean_6h',
        'transactions_lag_1h', 'transactions_mean_3h',
        'failure_rate_lag_1h', 'failure_rate_mean_3h',
        'hour_of_day', 'day_of_week', 'is_weekend']),
    ('transactions', [
        'transactions_lag_1h', 'transactions_lag_2h', 'transactions_lag_24h',
        'transactions_mean_3h', 'transactions_mean_6h',
        'revenue_lag_1h', 'revenue_mean_3h',
        'failure_rate_lag_1h', 'failure_rate_mean_3h',
        'hour_of_day', 'day_of_week', 'is_weekend']),
    ('failure_rate', [
        'failure_rate_lag_1h', 'failure_rate_lag_2h', 'failure_rate_lag_24h',
        'failure_rate_mean_3h', 'failure_rate_mean_6h',
        'revenue_lag_1h', 'revenue_lag_2h', 'revenue_lag_24h', 'revenue_mean_3h', 'revenue_mean_6h',
        'transactions_lag_1h', 'transactions_lag_2h', 'transactions_lag_24h',
        'transactions_mean_3h', 'transactions_mean_6h',
        'hour_of_day', 'day_of_week', 'is_weekend'])
) AS models(series, names)
