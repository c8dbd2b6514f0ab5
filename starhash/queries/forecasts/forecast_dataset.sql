-- uses: service_series as series_rows, series_features
SELECT * EXCLUDE (offer_code) FROM series_features
