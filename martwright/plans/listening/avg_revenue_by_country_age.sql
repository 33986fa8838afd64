-- Mean revenue per play by country and age band.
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
paid AS (
    SELECT *,
        regexp_replace(replace(revenue_usd, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
            AS revenue_text,
        replace(coalesce(nullif(revenue_text, ''), '0'), ',', '.') AS revenue_number,
        try_cast(revenue_number AS DOUBLE) AS revenue
    FROM play_facts
    WHERE regexp_full_match(revenue_number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(revenue)
)
SELECT country, age_band, avg(revenue) AS avg_revenue
FROM paid JOIN countries USING (user_id) JOIN age_bands USING (user_id)
WHERE 'Inconnu' NOT IN (country, age_band)
GROUP BY ALL
