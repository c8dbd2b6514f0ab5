-- Per forecast and model: the inputs outside their calibration range.
-- uses: input_values
SELECT offer_code, slot, period_type, series,
    count(low) > 0 AS calibrated,
    coalesce(string_agg(feature, ', ' ORDER BY feature_position) FILTER (x < low OR x > high), '')
        AS strays,
    (strays <> '')::INTEGER AS flag
FROM input_values
WHERE period_type <> 'calibration'
GROUP BY offer_code, slot, period_type, series
