-- uses: classified_failures
WITH counts AS (
    SELECT slot, cause, cause_status AS status, count(*) AS n FROM classified_failures GROUP BY ALL
)
SELECT slot,
    sum(n)::BIGINT AS failures,
    first(cause ORDER BY n DESC, cause) AS dominant_cause,
    round_even(1000 * max(n) / failures, 0) / 10 AS cause_share_pct,
    first(status ORDER BY n DESC, cause) AS cause_status,
    coalesce(sum(n) FILTER (status = 'technique_ponctuelle'), 0)::BIGINT AS technical_failures
FROM counts
GROUP BY slot
