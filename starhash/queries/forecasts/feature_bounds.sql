-- uses: service_series as series_rows, input_values
SELECT series, feature, feature_position, min(low) AS min_value, max(high) AS max_value
FROM model_inputs
LEFT JOIN input_values USING (series, feature, feature_position)
GROUP BY ALL
