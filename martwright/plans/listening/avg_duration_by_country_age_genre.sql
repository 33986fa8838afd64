-- Mean seconds per play by country, age band and genre.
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
),
timed AS (
    SELECT *,
        regexp_replace(replace(duration_sec, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
            AS duration_text,
        replace(coalesce(nullif(duration_text, ''), '0'), ',', '.') AS duration_number,
        try_cast(duration_number AS DOUBLE) AS duration
    FROM play_facts
    WHERE regexp_full_match(duration_number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(duration)
)
SELECT country, age_band, genre, avg(duration) AS avg_duration
FROM timed
JOIN countries USING (user_id)
JOIN age_bands USING (user_id)
JOIN genres USING (content_id)
WHERE 'Inconnu' NOT IN (country, age_band, genre) AND duration_sec IS NOT NULL
GROUP BY ALL
