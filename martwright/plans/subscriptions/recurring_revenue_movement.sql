-- Each offer's monthly sign-ups and cancellations at its last exported price.
WITH prices AS (
    SELECT offer_id, arg_max(monthly_price, line_no) AS price
    FROM offer_dim
    WHERE monthly_price IS NOT NULL
    GROUP BY offer_id
),
monthly AS (
    SELECT offer_id, date_trunc('month', DATE '2022-12-31' + day_no)::DATE AS month,
        sum(coalesce(new_subs, 0) * price) AS won, sum(coalesce(cancellations, 0) * price) AS lost
    FROM subscription_facts JOIN prices USING (offer_id)
    WHERE day_no IS NOT NULL
    GROUP BY ALL
)
SELECT offer_id, month, won::DOUBLE AS won, lost::DOUBLE AS lost, (won - lost)::DOUBLE AS net,
    (sum(won - lost) OVER (PARTITION BY offer_id ORDER BY month))::DOUBLE AS net_to_date
FROM monthly
