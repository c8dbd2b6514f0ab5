-- uses: event_facts
SELECT slot,
    hour(slot)::INTEGER AS hour_of_day,
    (isodow(slot) - 1)::INTEGER AS day_of_week,
    (isodow(slot) > 5)::INTEGER AS is_weekend,
    count(*) AS events,
    count(*) FILTER (event_type = 'consultation') AS consultations,
    count(*) FILTER (is_transaction) AS transactions,
    count(*) FILTER (succeeded) AS successes,
    count(*) FILTER (failed) AS failures,
    round_even(10000 * failures / greatest(transactions, 1), 0) / 10000 AS failure_rate,
    round_even(sum(cents), 0)::BIGINT / 100 AS revenue,
    row_number() OVER (ORDER BY slot) - 1 AS slot_index
FROM event_facts
GROUP BY slot
