-- The last well-formed line of each play source.
WITH lines AS (
    SELECT line_no,
        regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^,"]*)){10}') AS well_formed,
        list_transform(
            regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,"]*)', 1),
            lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
        ) AS f
    FROM export_lines
    WHERE file_name = 'source_dimension.csv' AND NOT starts_with(line_text, 'SQL>')
)
SELECT f[1] AS source_id, f[2] AS source_type, f[5] AS playlist_name, f[6] AS search_terms,
    CASE f[7] WHEN '1' THEN true WHEN '0' THEN false END AS algorithmic,
    CASE f[10] WHEN '1' THEN true WHEN '0' THEN false END AS autoplay
FROM lines
WHERE well_formed AND f[1] <> 'ID_SOURCE'
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_no DESC) = 1
