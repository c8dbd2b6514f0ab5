-- Failures with the status of their cause.
-- uses: event_facts
SELECT event_facts.*, coalesce(cause_status, 'a_verifier') AS cause_status
FROM event_facts
LEFT JOIN cause_classes USING (cause)
WHERE failed
