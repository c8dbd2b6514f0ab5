-- uses: offers_ranking
WITH sold AS (
    SELECT offer AS offer_code, slot, failed, cents
    FROM event_facts
    WHERE is_transaction AND offer IN (SELECT offer_code FROM offers_ranking WHERE reliable)
), calendar AS (
    SELECT offer_code, unnest(generate_series(min(slot), max(slot), INTERVAL 30 MINUTE)) AS slot
    FROM sold
    GROUP BY offer_code
)
SELECT offer_code, slot,
    count(failed) AS transactions,
    count(*) FILTER (failed) AS failures,
    round_even(10000 * failures / greatest(transactions, 1), 0) / 10000 AS failure_rate,
    round_even(coalesce(sum(cents), 0), 0)::BIGINT / 100 AS revenue
FROM calendar
LEFT JOIN sold USING (offer_code, slot)
GROUP BY offer_code, slot
