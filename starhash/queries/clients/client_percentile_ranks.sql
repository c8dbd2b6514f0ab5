-- uses: event_facts
WITH buyers AS (
    SELECT subscriber,
        count(*) AS transactions,
        round_even(sum(cents), 0)::BIGINT / 100 AS revenue,
        round_even(10000 * count(*) FILTER (succeeded) / count(*), 0) / 10000 AS success_rate
    FROM event_facts
    WHERE is_transaction
    GROUP BY subscriber
)
SELECT *,
    (rank() OVER (ORDER BY revenue)
        + (count(*) OVER (PARTITION BY revenue) - 1) / 2) / count(*) OVER () AS revenue_rank,
    (rank() OVER (ORDER BY transactions)
        + (count(*) OVER (PARTITION BY transactions) - 1) / 2) / count(*) OVER () AS volume_rank,
    (rank() OVER (ORDER BY success_rate)
        + (count(*) OVER (PARTITION BY success_rate) - 1) / 2) / count(*) OVER () AS success_rank
FROM buyers
