-- Facts, sign-ups and cancellations for every subset of three attributes.
WITH offers AS (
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
)
SELECT offer_type, continent, age_band, count(*) AS n_rows,
    sum(coalesce(new_subs, 0))::BIGINT AS new_subs,
    sum(coalesce(cancellations, 0))::BIGINT AS cancellations
FROM subscription_facts
JOIN offers USING (offer_id)
JOIN regions USING (region_id)
JOIN segments USING (segment_id)
WHERE 'Inconnu' NOT IN (offer_type, continent, age_band)
GROUP BY CUBE (offer_type, continent, age_band)
HAVING count(*) > 0
