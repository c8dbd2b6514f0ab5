-- The distinct records on accepted lines.
-- uses: split_lines
SELECT DISTINCT * EXCLUDE (file_name, line_no, field_count)
FROM split_lines
WHERE verdict = 'accepted'
