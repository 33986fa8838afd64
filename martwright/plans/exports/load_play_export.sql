-- Status and typed fields of each spooled play.
WITH lines AS (
    SELECT line_no, length(line_text) - length(replace(line_text, '"', '')) AS n_quotes,
        list_transform(
            regexp_extract_all(',' || line_text, ',(([^,"]|"[^"]*"?)*)', 1),
            lambda x: regexp_replace(replace(x, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
        ) AS f
    FROM export_lines
    WHERE file_name = 'streams_fact.csv' AND contains(line_text, ',')
        AND NOT starts_with(line_text, 'SQL>')
),
measured AS (
    SELECT *,
        replace(coalesce(nullif(f[8], ''), '0'), ',', '.') AS seconds,
        replace(coalesce(nullif(f[10], ''), '0'), ',', '.') AS dollars
    FROM lines
    WHERE f[3] IS DISTINCT FROM 'ID_UTILISATEUR'
),
checked AS (
    SELECT line_no,
        CASE
            WHEN n_quotes % 2 = 1 OR len(f) NOT BETWEEN 3 AND 11 THEN 'malformed'
            WHEN f[3] = '' THEN 'no_key'
            WHEN regexp_full_match(seconds, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND regexp_full_match(dollars, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(seconds AS DOUBLE))
                AND isfinite(try_cast(dollars AS DOUBLE)) THEN 'ok'
            ELSE 'bad_measure'
        END AS status,
        if(status = 'ok', [f[1], f[3], f[6], seconds, dollars], NULL) AS good
    FROM measured
)
SELECT line_no, status,
    CASE WHEN regexp_full_match(good[1], '\d{8}|\d{4}-\d\d-\d\d')
        THEN try_strptime(replace(good[1], '-', ''), '%Y%m%d')::DATE END AS play_day,
    good[2] AS user_id, nullif(good[3], '') AS content_id, good[4]::DOUBLE AS duration,
    good[5]::DOUBLE AS revenue
FROM checked
