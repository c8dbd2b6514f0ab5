-- uses: classified_failures
WITH hourly AS (
    SELECT cause, cause_status, date_trunc('hour', event_time) AS clock_hour, count(*) AS n
    FROM classified_failures
    GROUP BY ALL
)
SELECT cause,
    sum(n)::BIGINT AS failures,
    first(clock_hour ORDER BY n DESC, clock_hour) AS peak_hour,
    max(n) AS peak_failures,
    round_even(1000 * peak_failures / failures, 0) / 10 AS peak_share_pct,
    count(*) AS active_hours,
    cause_status
FROM hourly
GROUP BY cause, cause_status
