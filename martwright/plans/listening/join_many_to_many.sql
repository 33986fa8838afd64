-- Every play with every version of its listener's profile.
SELECT user_id, content_id, play_date, line_no AS version_line, valid_from, plan_name
FROM play_facts JOIN user_dynamic_dim USING (user_id)
