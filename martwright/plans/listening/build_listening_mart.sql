-- The usable plays, typed, with their dimensions.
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
dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(play_date, '\d{8}|\d{4}-\d\d-\d\d')
            THEN try_strptime(replace(play_date, '-', ''), '%Y%m%d')::DATE END AS play_day
    FROM play_facts
    WHERE play_day IS NOT NULL
),
timed AS (
    SELECT *,
        regexp_replace(replace(duration_sec, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
            AS duration_text,
        replace(coalesce(nullif(duration_text, ''), '0'), ',', '.') AS duration_number,
        try_cast(duration_number AS DOUBLE) AS duration
    FROM dated
    WHERE regexp_full_match(duration_number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(duration)
),
paid AS (
    SELECT *,
        regexp_replace(replace(revenue_usd, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
            AS revenue_text,
        replace(coalesce(nullif(revenue_text, ''), '0'), ',', '.') AS revenue_number,
        try_cast(revenue_number AS DOUBLE) AS revenue
    FROM timed
    WHERE regexp_full_match(revenue_number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(revenue)
)
SELECT play_day, user_id, content_id, country, age_band, genre, duration, revenue
FROM paid
JOIN countries USING (user_id)
JOIN age_bands USING (user_id)
JOIN genres USING (content_id)
WHERE 'Inconnu' NOT IN (country, age_band, genre)
