-- uses: event_facts
WITH gaps AS (
    SELECT 'offer_catalog' AS dictionary, offer AS missing_key, event_time
    FROM event_facts
    WHERE offer <> ''
        AND offer NOT IN (SELECT offer_code FROM offer_catalog c WHERE c.offer_name IS NOT NULL)
    UNION ALL
    SELECT 'error_codes', result_code::VARCHAR, event_time
    FROM event_facts
    WHERE failed AND result_code IS NOT NULL AND result_code::VARCHAR NOT IN (
        SELECT error_code FROM error_codes WHERE error_text IS NOT NULL)
    UNION ALL
    SELECT 'cause_classes', cause, event_time
    FROM event_facts
    WHERE failed AND cause NOT IN (SELECT cause FROM cause_classes WHERE cause_status IS NOT NULL)
)
SELECT dictionary, missing_key, count(*) AS events,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM gaps
GROUP BY ALL
