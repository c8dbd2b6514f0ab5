-- uses: event_facts
WITH marked AS (
    SELECT *,
        NOT EXISTS (FROM incident_log WHERE event_time BETWEEN starts_at AND ends_at) AS normal
    FROM event_facts
)
SELECT event_date,
    count(*) FILTER (NOT normal) AS excluded_events,
    count(*) FILTER (normal) AS events,
    count(*) FILTER (normal AND is_transaction) AS transactions,
    count(*) FILTER (normal AND failed) AS failures,
    round_even(10000 * failures / nullif(transactions, 0), 0) / 10000 AS failure_rate,
    round_even(coalesce(sum(cents) FILTER (normal), 0), 0)::BIGINT / 100 AS revenue
FROM marked
GROUP BY event_date
