-- The last well-formed line of each device.
WITH lines AS (
    SELECT line_no,
        regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^,"]*)){10}') AS well_formed,
        list_transform(
            regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,"]*)', 1),
            lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
        ) AS f
    FROM export_lines
    WHERE file_name = 'appareil_dimension.csv' AND NOT starts_with(line_text, 'SQL>')
)
SELECT f[1] AS device_id, f[2] AS device_type, f[3] AS maker, f[4] AS model, f[5] AS system,
    f[6] AS client, f[7] AS client_version, f[8] AS connection,
    CASE f[9] WHEN '1' THEN true WHEN '0' THEN false END AS group_session,
    CASE f[10] WHEN '1' THEN true WHEN '0' THEN false END AS remote_playback
FROM lines
WHERE well_formed AND f[1] <> 'ID_APPAREIL'
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_no DESC) = 1
