-- uses: offers_daily
WITH histories AS (
    SELECT offer_code, offer_name, count(*) AS n,
        list(transactions ORDER BY event_date) AS volumes,
        list((revenue * 100)::BIGINT ORDER BY event_date) AS cents,
        CASE WHEN n >= 10 THEN 5 ELSE n // 2 END AS head,
        CASE WHEN n >= 10 THEN 5 ELSE n - n // 2 END AS tail
    FROM offers_daily
    WHERE offer_code <> '' AND event_date NOT IN ('2026-07-08', '2026-07-09')
    GROUP BY offer_code, offer_name
), sums AS (
    SELECT *,
        list_sum(volumes)::BIGINT AS transactions,
        n >= 10 AND transactions >= 1000 AS reliable,
        list_sum(volumes[:head]) * tail AS volume_before,
        list_sum(volumes[-tail:]) * head AS volume_after,
        list_sum(cents[:head]) * tail AS cents_before,
        list_sum(cents[-tail:]) * head AS cents_after,
        1000 * (volume_after - volume_before) / volume_before AS volume_permille,
        CASE WHEN cents_before = 0 THEN 0
            ELSE 1000 * (cents_after - cents_before) / cents_before END AS revenue_permille
    FROM histories
)
SELECT offer_code, offer_name, n AS active_days, transactions, reliable,
    round_even(volume_permille, 0) / 10 AS volume_change_pct,
    CASE WHEN NOT reliable THEN 'non_evaluable' WHEN volume_permille > 100 THEN 'hausse'
        WHEN volume_permille < -100 THEN 'baisse' ELSE 'stable' END AS volume_trend,
    round_even(revenue_permille, 0) / 10 AS revenue_change_pct,
    CASE WHEN NOT reliable THEN 'non_evaluable' WHEN revenue_permille > 100 THEN 'hausse'
        WHEN revenue_permille < -100 THEN 'baisse' ELSE 'stable' END AS revenue_trend,
    round_even(list_sum(cents[:head]) / (10 * head), 0) / 10 AS revenue_mean_start,
    round_even(list_sum(cents[-tail:]) / (10 * tail), 0) / 10 AS revenue_mean_end
FROM sums
