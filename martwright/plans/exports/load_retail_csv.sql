-- Status and typed fields of each retail line.
WITH lines AS (
    SELECT line_no,
        regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^,"]*)){21}') AS well_formed,
        list_transform(
            regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,"]*)', 1),
            lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
        ) AS f
    FROM export_lines
    WHERE file_name = 'retail.csv' AND line_text <> '' AND NOT starts_with(line_text, 'Row ID,')
),
checked AS (
    SELECT line_no,
        list_filter(f[18:21], lambda x: NOT regexp_full_match(x, '-?\d+(\.\d+)?')) AS faults,
        CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN len(faults) > 0 THEN 'bad_measure'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', f, NULL) AS good
    FROM lines
)
SELECT line_no, status, good[2] AS order_id,
    CASE WHEN regexp_full_match(good[3], '\d\d?/\d\d?/\d{4}')
        THEN try_strptime(good[3], '%m/%d/%Y')::DATE END AS order_date,
    good[6] AS customer_id, good[17] AS product_name, good[18]::DOUBLE AS sales,
    good[19]::DOUBLE AS quantity, good[21]::DOUBLE AS profit
FROM checked
