-- uses: split_lines
SELECT file_name,
    count(*) AS line_count,
    count(*) FILTER (verdict = 'blank') AS blank,
    count(*) FILTER (verdict = 'bad_quoting') AS bad_quoting,
    count(*) FILTER (verdict = 'too_many_fields') AS too_many_fields,
    count(*) FILTER (verdict = 'bad_time') AS bad_time,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'accepted' AND field_count < 9) AS padded,
    min(line_no) FILTER (verdict NOT IN ('blank', 'accepted')) AS first_rejected_line
FROM split_lines
GROUP BY file_name
