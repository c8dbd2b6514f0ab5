-- uses: offers_ranking, offers_trend
WITH metrics AS (
    SELECT offer_code, r.offer_name, revenue, success_rate, r.transactions, revenue_change_pct
    FROM offers_ranking r
    JOIN offers_trend t USING (offer_code)
    WHERE r.reliable AND t.reliable
), ranks AS (
    SELECT *,
        (rank() OVER (ORDER BY revenue)
            + (count(*) OVER (PARTITION BY revenue) - 1) / 2) / count(*) OVER () AS revenue_rank,
        (rank() OVER (ORDER BY success_rate)
            + (count(*) OVER (PARTITION BY success_rate) - 1) / 2) / count(*) OVER ()
            AS success_rank,
        (rank() OVER (ORDER BY transactions)
            + (count(*) OVER (PARTITION BY transactions) - 1) / 2) / count(*) OVER ()
            AS volume_rank,
        (rank() OVER (ORDER BY revenue_change_pct)
            + (count(*) OVER (PARTITION BY revenue_change_pct) - 1) / 2) / count(*) OVER ()
            AS trend_rank
    FROM metrics
)
SELECT *,
    35 * revenue_rank + 30 * success_rank + 20 * volume_rank + 15 * trend_rank AS performance_index
FROM ranks
