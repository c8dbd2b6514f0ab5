-- uses: offers_ranking
WITH scores AS (
    SELECT 'revenue' AS criterion, 5 AS size, revenue AS score, * FROM offers_ranking
    UNION ALL SELECT 'transactions', 10, transactions, * FROM offers_ranking
    UNION ALL SELECT 'success_rate', 5, success_rate, * FROM offers_ranking WHERE reliable
    UNION ALL SELECT 'failures', 5, failures, * FROM offers_ranking
)
SELECT criterion,
    (row_number() OVER (PARTITION BY criterion ORDER BY score DESC, offer_code))::INTEGER
        AS offer_rank,
    offer_code, offer_name, score, reliable
FROM scores
QUALIFY offer_rank <= size
