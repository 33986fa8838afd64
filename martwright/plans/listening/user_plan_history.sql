-- Each user's periods on a plan.
WITH versions AS (
    SELECT user_id, valid_from, arg_max(plan_name, line_no) AS plan_name
    FROM user_dynamic_dim
    WHERE user_id IS NOT NULL AND valid_from IS NOT NULL AND plan_name IS NOT NULL
    GROUP BY user_id, valid_from
),
changes AS (
    SELECT *, lag(plan_name) OVER (PARTITION BY user_id ORDER BY valid_from) AS previous_plan
    FROM versions
    QUALIFY previous_plan IS DISTINCT FROM plan_name
)
SELECT user_id, valid_from,
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
    plan_name, previous_plan
FROM changes
