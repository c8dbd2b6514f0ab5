-- Records that are equal in all nine raw fields count once.
-- uses: filled_records
SELECT * EXCLUDE (source_file), min(source_file) AS first_delivery
FROM filled_records
GROUP BY ALL
