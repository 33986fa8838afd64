-- Status and typed fields of each pipe-terminated order line.
WITH checked AS (
    SELECT line_no, string_split(line_text, '|') AS f,
        CASE
            WHEN len(f) <> 10 OR f[10] <> '' THEN 'malformed'
            WHEN regexp_full_match(f[1], '\d{1,18}') AND regexp_full_match(f[2], '\d{1,18}')
                AND regexp_full_match(f[4], '-?\d+(\.\d+)?')
                AND regexp_full_match(f[5], '\d{4}-\d\d-\d\d')
                AND try_cast(f[5] AS DATE) IS NOT NULL THEN 'ok'
            ELSE 'bad_value'
        END AS status,
        if(status = 'ok', f, NULL) AS good
    FROM export_lines
    WHERE file_name = 'orders.tbl' AND line_text <> ''
)
SELECT line_no, status, good[1]::BIGINT AS orderkey, good[2]::BIGINT AS custkey,
    good[4]::DOUBLE AS totalprice, good[5]::DATE AS orderdate, good[9] AS comment
FROM checked
