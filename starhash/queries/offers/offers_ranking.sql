-- uses: offers_daily
SELECT offer_code, offer_name,
    sum((d.revenue * 100)::BIGINT) / 100 AS revenue,
    sum(d.transactions)::BIGINT AS transactions,
    sum(d.successes)::BIGINT AS successes,
    sum(d.failures)::BIGINT AS failures,
    count(*) AS active_days,
    round_even(10000 * sum(d.successes) / sum(d.transactions), 0) / 10000 AS success_rate,
    sum(d.transactions) >= 1000 AND count(*) >= 10 AS reliable
FROM offers_daily d
WHERE offer_code <> ''
GROUP BY offer_code, offer_name
