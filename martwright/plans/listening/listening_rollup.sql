-- Plays and different listeners at four depths.
WITH countries AS (
    SELECT user_id,
        regexp_replace(replace(country, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS country
    FROM user_static_dim
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
),
age_bands AS (
    SELECT user_id,
        regexp_replace(replace(age_band, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS age_band
    FROM user_dynamic_dim
    WHERE age_band IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
),
genres AS (
    SELECT content_id,
        regexp_replace(replace(genre, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS genre
    FROM content_dim
    WHERE genre IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY line_no DESC) = 1
)
SELECT (3 - bit_count(grouping(country, age_band, genre)))::INT AS depth,
    country, age_band, genre, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners
FROM play_facts
JOIN countries USING (user_id)
JOIN age_bands USING (user_id)
JOIN genres USING (content_id)
WHERE 'Inconnu' NOT IN (country, age_band, genre)
GROUP BY ROLLUP (country, age_band, genre)
HAVING count(*) > 0
