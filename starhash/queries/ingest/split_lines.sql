-- Every line with its nine fields and its verdict.
WITH trimmed AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM cdr_lines
), split AS (
    SELECT *,
        regexp_full_match(line || ';', '(("([^"]|"")*"|[^";][^;]*|);)*') AS well_quoted,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ';', '("([^"]|"")*"|[^";][^;]*|);', 1)
        ] AS fields
    FROM trimmed
), timed AS (
    SELECT *, try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') AS parsed_time FROM split
)
SELECT file_name, line_no, len(fields) AS field_count,
    coalesce(fields[1], '') AS event_time,
    coalesce(fields[2], '') AS service_class,
    coalesce(fields[3], '') AS subscriber,
    coalesce(fields[4], '') AS offer,
    coalesce(fields[5], '') AS price,
    coalesce(fields[6], '') AS result_code,
    coalesce(fields[7], '') AS msg,
    coalesce(fields[8], '') AS short_code,
    coalesce(fields[9], '') AS params,
    CASE
        WHEN regexp_full_match(line, ' *') THEN 'blank'
        WHEN NOT well_quoted THEN 'bad_quoting'
        WHEN len(fields) > 9 THEN 'too_many_fields'
        WHEN strftime(parsed_time, '%Y-%m-%d %H:%M:%S') = fields[1] AND year(parsed_time) > 0
            THEN 'accepted'
        ELSE 'bad_time'
    END AS verdict
FROM timed
