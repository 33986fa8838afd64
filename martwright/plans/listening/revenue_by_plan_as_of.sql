-- Monthly plays and revenue by the plan in force on the day.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(play_date, '\d{8}|\d{4}-\d\d-\d\d')
            THEN try_strptime(replace(play_date, '-', ''), '%Y%m%d')::DATE END AS play_day
    FROM play_facts
    WHERE play_day IS NOT NULL
),
paid AS (
    SELECT *,
        regexp_replace(replace(revenue_usd, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
            AS revenue_text,
        replace(coalesce(nullif(revenue_text, ''), '0'), ',', '.') AS revenue_number,
        try_cast(revenue_number AS DOUBLE) AS revenue
    FROM dated
    WHERE regexp_full_match(revenue_number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(revenue)
),
versions AS (
    SELECT user_id, valid_from, arg_max(plan_name, line_no) AS plan_name
    FROM user_dynamic_dim
    WHERE user_id IS NOT NULL AND valid_from IS NOT NULL AND plan_name IS NOT NULL
    GROUP BY user_id, valid_from
)
SELECT date_trunc('month', play_day)::DATE AS month, plan_name, count(*) AS n_plays,
    sum(revenue) AS revenue
FROM paid ASOF LEFT JOIN versions ON paid.user_id = versions.user_id AND play_day >= valid_from
GROUP BY ALL
