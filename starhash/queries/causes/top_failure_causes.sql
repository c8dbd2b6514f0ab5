-- uses: event_facts
SELECT (row_number() OVER (ORDER BY count(*) DESC, cause))::INTEGER AS cause_rank,
    cause, count(*) AS failures
FROM event_facts
WHERE failed
GROUP BY cause
QUALIFY cause_rank <= 10
