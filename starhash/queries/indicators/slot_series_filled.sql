-- uses: slot_series
WITH calendar AS (
    SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 30 MINUTE)) AS slot
    FROM slot_series
)
SELECT slot,
    hour(slot)::INTEGER AS hour_of_day,
    (isodow(slot) - 1)::INTEGER AS day_of_week,
    (isodow(slot) > 5)::INTEGER AS is_weekend,
    coalesce(COLUMNS('events|consultations|transactions|successes|failure|revenue'), 0),
    row_number() OVER (ORDER BY slot) - 1 AS slot_index
FROM calendar
LEFT JOIN slot_series USING (slot)
