-- uses: clean_events
SELECT event_type, count(*) AS events FROM clean_events GROUP BY event_type
