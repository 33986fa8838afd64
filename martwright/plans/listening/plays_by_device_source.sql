-- Streams and their valid share by device type and source type.
WITH device_lines AS (
    SELECT line_no, line_text,
        list_transform(
            string_split(line_text, ','),
            lambda x: regexp_replace(replace(x, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
        ) AS f
    FROM export_lines
    WHERE file_name = 'appareil_dimension.csv'
),
source_lines AS (
    SELECT line_no, line_text,
        list_transform(
            string_split(line_text, ','),
            lambda x: regexp_replace(replace(x, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
        ) AS f
    FROM export_lines
    WHERE file_name = 'source_dimension.csv'
),
devices AS (
    SELECT f[1] AS device_id, arg_max(f[2], line_no) AS device_type
    FROM device_lines
    WHERE NOT starts_with(line_text, 'SQL>') AND f[1] <> '' AND NOT starts_with(f[1], 'ID_')
    GROUP BY ALL
),
sources AS (
    SELECT f[1] AS source_id, arg_max(f[2], line_no) AS source_type
    FROM source_lines
    WHERE NOT starts_with(line_text, 'SQL>') AND f[1] <> '' AND NOT starts_with(f[1], 'ID_')
    GROUP BY ALL
)
SELECT device_type, source_type, sum(coalesce(nb_stream, 0))::BIGINT AS n_streams,
    sum(coalesce(nb_valid, 0))::BIGINT AS n_valid, n_valid / nullif(n_streams, 0) AS valid_share
FROM play_facts JOIN devices USING (device_id) JOIN sources USING (source_id)
WHERE 'Inconnu' NOT IN (device_type, source_type)
GROUP BY device_type, source_type
