-- Status and typed fields of each subscription line.
WITH lines AS (
    SELECT line_no, length(line_text) - length(replace(line_text, '"', '')) AS n_quotes,
        list_transform(
            regexp_extract_all(',' || line_text, ',(([^,"]|"[^"]*"?)*)', 1),
            lambda x: regexp_replace(replace(x, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
        ) AS f
    FROM export_lines
    WHERE file_name = 'abonnement_facts.csv' AND NOT starts_with(line_text, 'SQL>')
        AND NOT regexp_full_match(line_text, ' *|\d+ lignes selectionnees\.')
        AND NOT regexp_matches(replace(line_text, '"', ''), '^(ID_|Row ID,)')
),
parsed AS (
    SELECT *,
        list_transform(
            [f[1]] || [coalesce(nullif(x, ''), '0') FOR x IN [f[5], f[6], f[7]]],
            lambda x: try_cast(trunc(try_cast(regexp_extract(
                replace(x, ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
            ) AS DOUBLE)) AS BIGINT)
        ) AS n
    FROM lines
),
checked AS (
    SELECT line_no,
        CASE
            WHEN n_quotes % 2 = 1 OR len(f) NOT BETWEEN 4 AND 7 THEN 'malformed'
            WHEN '' IN (f[2], f[3], f[4]) THEN 'no_key'
            WHEN list_count(n[2:4]) < 3 THEN 'bad_measure'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', f, NULL) AS texts, if(status = 'ok', n, NULL) AS numbers
    FROM parsed
)
SELECT line_no, status, try_cast(numbers[1] AS INT) AS day_no, texts[2] AS offer_id,
    texts[3] AS region_id, texts[4] AS segment_id, numbers[2] AS new_subs,
    numbers[3] AS active_subs, numbers[4] AS cancellations
FROM checked
