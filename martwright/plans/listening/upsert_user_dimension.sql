-- Each user's newest profile version.
SELECT user_id, line_no, valid_from, plan_name, age_band
FROM user_dynamic_dim
WHERE user_id IS NOT NULL AND valid_from IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY valid_from DESC, line_no DESC) = 1
