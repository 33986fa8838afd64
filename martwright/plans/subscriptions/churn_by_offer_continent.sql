-- Total cancellations by offer type and continent, from the CSV lines.
WITH fact_lines AS (
    SELECT line_no, line_text,
        list_transform(
            string_split(line_text, ','),
            lambda x: regexp_replace(replace(x, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
        ) AS f
    FROM export_lines
    WHERE file_name = 'abonnement_facts.csv'
),
offer_lines AS (
    SELECT line_no, line_text,
        list_transform(
            string_split(line_text, ','),
            lambda x: regexp_replace(replace(x, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
        ) AS f
    FROM export_lines
    WHERE file_name = 'offre_dimension.csv'
),
region_lines AS (
    SELECT line_no, line_text,
        list_transform(
            string_split(line_text, ','),
            lambda x: regexp_replace(replace(x, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
        ) AS f
    FROM export_lines
    WHERE file_name = 'region_dimension.csv'
),
facts AS (
    SELECT f[2] AS offer_id, f[3] AS region_id, coalesce(nullif(f[7], ''), '0') AS lost
    FROM fact_lines
),
offers AS (
    SELECT f[1] AS offer_id, arg_max(f[3], line_no) AS offer_type FROM offer_lines GROUP BY ALL
),
regions AS (
    SELECT f[1] AS region_id, arg_max(f[7], line_no) AS continent FROM region_lines GROUP BY ALL
)
SELECT offer_type, continent, sum(trunc(lost::DOUBLE)::BIGINT)::BIGINT AS cancellations
FROM facts JOIN offers USING (offer_id) JOIN regions USING (region_id)
WHERE offer_id NOT IN ('', 'ID_offre', 'ID_region')
    AND region_id NOT IN ('', 'ID_offre', 'ID_region')
    AND 'Inconnu' NOT IN (offer_type, continent)
    AND regexp_full_match(lost, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(try_cast(lost AS DOUBLE))
GROUP BY ALL
