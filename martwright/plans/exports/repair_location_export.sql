-- Coordinates of each location line, rejoined where a decimal comma cut them.
WITH lines AS (
    SELECT line_no, line_text,
        list_transform(
            string_split(line_text, ','),
            lambda x: regexp_replace(replace(x, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
        ) AS f
    FROM export_lines
    WHERE file_name = 'localisation_dimension.csv'
),
joined AS (
    SELECT line_no, f,
        CASE len(f) WHEN 10 THEN f[8] WHEN 12 THEN f[8] || '.' || f[9] END AS x,
        CASE len(f) WHEN 10 THEN f[9] WHEN 12 THEN f[10] || '.' || f[11] END AS y,
        regexp_full_match(x, '-?\d+(\.\d+)?') AND regexp_full_match(y, '-?\d+(\.\d+)?') AS readable
    FROM lines
    WHERE len(f) >= 10 AND NOT starts_with(line_text, 'SQL>')
        AND f[1] NOT IN ('', 'ID_LOCALISATION')
)
SELECT line_no, f[1] AS location_id, f[2] AS city, f[-1] AS main_language,
    if(readable, x, NULL)::DOUBLE AS longitude, if(readable, y, NULL)::DOUBLE AS latitude,
    if(readable, if(len(f) = 10, 'ok', 'repaired'), 'malformed') AS status
FROM joined
