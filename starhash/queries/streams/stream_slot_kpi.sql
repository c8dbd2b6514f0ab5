-- uses: slot_series
SELECT * EXCLUDE (hour_of_day, day_of_week, is_weekend, slot_index) FROM slot_series
