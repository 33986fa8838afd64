-- Status and typed fields of each pipe-terminated customer line.
WITH checked AS (
    SELECT line_no, string_split(line_text, '|') AS f,
        CASE
            WHEN len(f) <> 9 OR f[9] <> '' THEN 'malformed'
            WHEN regexp_full_match(f[1], '\d{1,18}')
                AND regexp_full_match(f[6], '-?\d+(\.\d+)?') THEN 'ok'
            ELSE 'bad_value'
        END AS status,
        if(status = 'ok', f, NULL) AS good
    FROM export_lines
    WHERE file_name = 'customers.tbl' AND line_text <> ''
)
SELECT line_no, status, good[1]::BIGINT AS custkey, good[2] AS name,
    good[6]::DOUBLE AS acctbal, good[7] AS mktsegment
FROM checked
