-- uses: event_facts
SELECT subscriber, count(*) AS failures,
    min(event_time) AS first_attempt, max(event_time) AS last_attempt
FROM event_facts
WHERE is_transaction
GROUP BY subscriber
HAVING bool_and(failed) AND count(*) >= 3
