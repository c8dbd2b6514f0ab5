-- Ranks come from comparing each pair with its peers: a win counts 1, a tie 0 and a loss -1.
-- uses: offer_performance_index
WITH days AS (
    SELECT service_class, offer AS offer_code, event_date,
        event_date NOT IN ('2026-07-08', '2026-07-09') AS normal,
        count(*) AS tried,
        count(*) FILTER (succeeded) AS won,
        round_even(sum(cents), 0)::BIGINT AS day_cents
    FROM event_facts
    WHERE is_transaction AND offer IN (SELECT offer_code FROM offer_performance_index)
    GROUP BY ALL
), histories AS (
    SELECT service_class, offer_code,
        sum(day_cents) / 100 AS revenue,
        round_even(10000 * sum(won) / sum(tried), 0) / 10000 AS success_rate,
        sum(tried)::BIGINT AS transactions,
        list(day_cents ORDER BY event_date) FILTER (normal) AS cents
    FROM days
    GROUP BY service_class, offer_code
), pairs AS (
    SELECT * EXCLUDE (cents),
        CASE WHEN list_sum(cents[:5]) = 0 THEN 0 ELSE round_even(
            1000 * (list_sum(cents[-5:]) - list_sum(cents[:5])) / list_sum(cents[:5]), 0) / 10
        END AS revenue_change_pct
    FROM histories
    WHERE len(cents) >= 10
)
SELECT own.*,
    50 + (50 + sum(
        35 * sign(own.revenue - peer.revenue)::INTEGER
        + 30 * sign(own.success_rate - peer.success_rate)::INTEGER
        + 20 * sign(own.transactions - peer.transactions)::INTEGER
        + 15 * sign(own.revenue_change_pct - peer.revenue_change_pct)::INTEGER
    ) / 2) / count(*) AS performance_index
FROM pairs own
JOIN pairs peer USING (service_class)
GROUP BY ALL
