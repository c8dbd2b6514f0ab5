-- The service as one series, in the shape of an offer's.
-- uses: slot_series
SELECT '' AS offer_code, * FROM slot_series
