-- What each dimension join does with the facts.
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
offers AS (
    SELECT offer_id,
        regexp_replace(replace(offer_type, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS offer_type
    FROM offer_dim
    WHERE offer_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY line_no DESC) = 1
),
regions AS (
    SELECT region_id,
        regexp_replace(replace(continent, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS continent
    FROM region_dim
    WHERE continent IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY line_no DESC) = 1
),
segments AS (
    SELECT segment_id,
        regexp_replace(replace(age_band, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS age_band
    FROM segment_dim
    WHERE age_band IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY line_no DESC) = 1
),
links (dimension, id, attribute) AS (
    SELECT 'user_static_dim', user_id, country
    FROM play_facts LEFT JOIN countries USING (user_id)
    UNION ALL
    SELECT 'user_dynamic_dim', user_id, age_band
    FROM play_facts LEFT JOIN age_bands USING (user_id)
    UNION ALL
    SELECT 'content_dim', content_id, genre
    FROM play_facts LEFT JOIN genres USING (content_id)
    UNION ALL
    SELECT 'offer_dim', offer_id, offer_type
    FROM subscription_facts LEFT JOIN offers USING (offer_id)
    UNION ALL
    SELECT 'region_dim', region_id, continent
    FROM subscription_facts LEFT JOIN regions USING (region_id)
    UNION ALL
    SELECT 'segment_dim', segment_id, age_band
    FROM subscription_facts LEFT JOIN segments USING (segment_id)
)
SELECT dimension,
    CASE
        WHEN id IS NULL THEN 'null_key'
        WHEN attribute IS NULL THEN 'no_match'
        WHEN attribute = 'Inconnu' THEN 'unknown'
        ELSE 'matched'
    END AS outcome,
    count(*) AS n_rows, count(DISTINCT id) AS n_keys
FROM links
GROUP BY ALL
