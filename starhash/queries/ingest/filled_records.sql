-- Every delivered record, with empty text for null.
SELECT coalesce(COLUMNS(*), '') FROM cdr_records
