-- uses: offer_performance_index
WITH metrics AS (
    UNPIVOT (
        SELECT offer_code, revenue, success_rate, transactions::DOUBLE AS volume, revenue_change_pct
        FROM offer_performance_index
    ) ON COLUMNS(* EXCLUDE (offer_code)) INTO NAME metric VALUE x
), scores AS (
    SELECT offer_code, metric,
        CASE WHEN min(x) OVER w < max(x) OVER w
            THEN (x - avg(x) OVER w) / stddev_samp(x) OVER w END AS z
    FROM metrics
    WINDOW w AS (PARTITION BY metric)
)
SELECT offer_code,
    max(z) FILTER (metric = 'revenue') AS z_revenue,
    max(z) FILTER (metric = 'success_rate') AS z_success_rate,
    max(z) FILTER (metric = 'volume') AS z_transactions,
    max(z) FILTER (metric = 'revenue_change_pct') AS z_revenue_change
FROM scores
GROUP BY offer_code
