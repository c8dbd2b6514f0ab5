-- uses: kpi_daily, offers_daily, slot_series, offers_ranking
WITH stacked AS (
    SELECT 'clean_events' AS table_name, succeeded::INTEGER AS won, failed::INTEGER AS lost, cents
    FROM event_facts
    UNION ALL SELECT 'kpi_daily', successes, failures, (revenue * 100)::BIGINT FROM kpi_daily
    UNION ALL SELECT 'offers_daily', successes, failures, (revenue * 100)::BIGINT FROM offers_daily
    UNION ALL SELECT 'slot_series', successes, failures, (revenue * 100)::BIGINT FROM slot_series
    UNION ALL
    SELECT 'offers_ranking', successes, failures, (revenue * 100)::BIGINT FROM offers_ranking
), names AS (
    SELECT unnest(['clean_events', 'kpi_daily', 'offers_daily', 'slot_series', 'offers_ranking'])
        AS table_name
), totals AS (
    SELECT table_name,
        count(won) AS row_count,
        coalesce(sum(won), 0)::BIGINT AS successes,
        coalesce(sum(lost), 0)::BIGINT AS failures,
        round_even(coalesce(sum(cents), 0), 0)::BIGINT / 100 AS revenue
    FROM names
    LEFT JOIN stacked USING (table_name)
    GROUP BY table_name
)
SELECT *,
    [successes, failures] = (
        SELECT [successes, failures] FROM totals WHERE table_name = 'clean_events'
    ) AS counts_match
FROM totals
