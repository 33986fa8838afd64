-- Plays per country, and those by listeners who signed up elsewhere.
WITH countries AS (
    SELECT user_id,
        regexp_replace(replace(country, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS country
    FROM user_static_dim
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
),
location_lines AS (
    SELECT line_no, line_text,
        list_transform(
            string_split(line_text, ','),
            lambda x: regexp_replace(replace(x, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
        ) AS f
    FROM export_lines
    WHERE file_name = 'localisation_dimension.csv'
),
locations AS (
    SELECT f[1] AS location_id, arg_max(f[4], line_no) AS visited
    FROM location_lines
    WHERE NOT starts_with(line_text, 'SQL>') AND f[1] <> '' AND NOT starts_with(f[1], 'ID_')
    GROUP BY ALL
)
SELECT visited AS country, count(*) AS n_plays,
    count(*) FILTER (home.country <> visited) AS n_visitor_plays,
    count(DISTINCT user_id) FILTER (home.country <> visited) AS n_visitors,
    n_visitor_plays / n_plays AS visitor_share
FROM play_facts JOIN locations USING (location_id) JOIN countries AS home USING (user_id)
WHERE 'Inconnu' NOT IN (visited, home.country)
GROUP BY visited
