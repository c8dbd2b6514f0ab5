-- Whatever the statement calls raw_rows, with types, event types and pseudonyms.
WITH numbers AS (
    SELECT *,
        try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS parsed_time,
        try_cast(regexp_extract(price, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
            AS DOUBLE) AS parsed_price,
        try_cast(regexp_extract(result_code, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
            AS DOUBLE) AS parsed_code,
        trim(regexp_replace(result_code, '[eE].*|\D', '', 'g'), '0') AS code_digits
    FROM raw_rows
)
SELECT
    * REPLACE (
        CASE WHEN strftime(parsed_time, '%Y-%m-%d %H:%M:%S') = event_time AND year(parsed_time) > 0
            THEN parsed_time END AS event_time,
        CASE WHEN subscriber = '' THEN ''
            ELSE sha256(unhex('${outer_pad}')
                || unhex(sha256(unhex('${inner_pad}') || encode(subscriber)))) END AS subscriber,
        CASE WHEN isfinite(parsed_price) THEN parsed_price END AS price,
        CASE WHEN parsed_code = floor(parsed_code)
                AND code_digits = trim(try_cast(abs(parsed_code) AS BIGINT)::VARCHAR, '0')
            THEN try_cast(parsed_code AS INTEGER) END AS result_code
    ),
    event_time AS raw_time,
    subscriber AS raw_subscriber,
    price AS raw_price,
    result_code AS raw_code,
    CASE msg
        WHEN 'Suivi conso' THEN 'consultation'
        WHEN 'success' THEN 'transaction_success'
        WHEN '' THEN 'unknown'
        ELSE 'transaction_failed'
    END AS event_type
FROM numbers
