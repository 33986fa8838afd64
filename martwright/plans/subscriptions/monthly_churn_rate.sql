-- Monthly cancellations, net additions and churn rate per offer type.
WITH offers AS (
    SELECT offer_id,
        regexp_replace(replace(offer_type, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS offer_type
    FROM offer_dim
    WHERE offer_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY line_no DESC) = 1
),
monthly AS (
    SELECT offer_type, date_trunc('month', DATE '2022-12-31' + day_no)::DATE AS month,
        sum(coalesce(new_subs, 0)) AS won, sum(coalesce(cancellations, 0)) AS lost,
        sum(active_subs) AS base
    FROM subscription_facts JOIN offers USING (offer_id)
    WHERE day_no IS NOT NULL AND offer_type <> 'Inconnu'
    GROUP BY ALL
)
SELECT offer_type, month, lost::BIGINT AS cancellations, (won - lost)::BIGINT AS net_adds,
    (sum(won - lost) OVER (PARTITION BY offer_type ORDER BY month))::BIGINT AS net_adds_to_date,
    lost / nullif(base, 0) AS churn_rate
FROM monthly
