-- The share of each sign-up cohort that listens in each later month.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(play_date, '\d{8}|\d{4}-\d\d-\d\d')
            THEN try_strptime(replace(play_date, '-', ''), '%Y%m%d')::DATE END AS play_day
    FROM play_facts
    WHERE play_day IS NOT NULL
),
members AS (
    SELECT user_id, date_trunc('month', arg_max(signup_date, line_no))::DATE AS cohort_month
    FROM user_static_dim
    WHERE user_id IS NOT NULL AND signup_date IS NOT NULL
    GROUP BY user_id
),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members
)
SELECT cohort_month, date_diff('month', cohort_month, play_day)::INT AS months_since,
    count(DISTINCT user_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM dated JOIN cohorts USING (user_id)
WHERE play_day >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
