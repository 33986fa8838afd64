-- Facts and cancellations by offer type and continent, over the whole stream.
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
)
SELECT offer_type, continent, count(*) AS n_rows,
    sum(coalesce(cancellations, 0))::BIGINT AS cancellations, max(day_no) AS last_day_no
FROM subscription_facts JOIN offers USING (offer_id) JOIN regions USING (region_id)
WHERE 'Inconnu' NOT IN (offer_type, continent)
GROUP BY ALL
