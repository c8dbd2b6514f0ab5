-- The slots of every fold, on its training or its test side.
-- uses: forecast_dataset
WITH normal AS (
    SELECT slot, row_number() OVER (ORDER BY slot) AS i, count(*) OVER () AS n
    FROM forecast_dataset
    WHERE period_type <> 'validation_retrospective'
)
SELECT 'expanding' AS scheme, k::INTEGER AS fold, slot, i > n - (6 - k) * (n // 6) AS is_test
FROM normal
JOIN range(1, 6) AS folds(k) ON n >= 6 AND i <= n - (5 - k) * (n // 6)
UNION ALL
SELECT 'holdout', 1, slot, row_number() OVER (ORDER BY slot) > (4 * count(*) OVER ()) // 5
FROM forecast_dataset
WHERE period_type = 'calibration'
