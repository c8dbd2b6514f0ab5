-- uses: event_facts
WITH counts AS (
    SELECT offer, cause, count(*) FILTER (failed) AS n
    FROM event_facts
    WHERE is_transaction AND offer <> ''
    GROUP BY ALL
)
SELECT offer AS offer_code,
    sum(n)::BIGINT AS failures,
    first(cause ORDER BY n DESC, cause) AS dominant_cause,
    max(n) AS cause_failures,
    round_even(1000 * cause_failures / greatest(failures, 1), 0) / 10 AS cause_share_pct,
    coalesce(first(cause_classes.cause_status ORDER BY n DESC, cause), 'a_verifier') AS cause_status
FROM counts
LEFT JOIN cause_classes USING (cause)
GROUP BY offer
