-- uses: offer_slot_series as series_rows, stray_inputs
SELECT offer_code, slot, period_type,
    CASE WHEN calibrated THEN flag END AS revenue_outside,
    CASE WHEN calibrated THEN strays END AS revenue_outside_features
FROM stray_inputs
WHERE series = 'revenue'
