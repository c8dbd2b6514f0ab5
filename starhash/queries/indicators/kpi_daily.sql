-- uses: event_facts
SELECT event_date,
    count(*) AS events,
    count(*) FILTER (event_type = 'consultation') AS consultations,
    count(*) FILTER (is_transaction) AS transactions,
    count(*) FILTER (succeeded) AS successes,
    count(*) FILTER (failed) AS failures,
    count(*) FILTER (event_type = 'unknown') AS unknowns,
    round_even(10000 * successes / nullif(transactions, 0), 0) / 10000 AS success_rate,
    round_even(10000 * failures / nullif(transactions, 0), 0) / 10000 AS failure_rate,
    round_even(sum(cents), 0)::BIGINT / 100 AS revenue,
    count(DISTINCT offer) FILTER (is_transaction) AS distinct_offers
FROM event_facts
GROUP BY event_date
