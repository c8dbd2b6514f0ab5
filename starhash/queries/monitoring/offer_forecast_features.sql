-- uses: offer_slot_series as series_rows, series_features
SELECT * FROM series_features
