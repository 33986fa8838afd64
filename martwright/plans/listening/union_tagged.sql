-- Plays, sign-ups and profile versions, labelled by origin.
SELECT 'play_facts' AS source, user_id, loaded_on AS record_date, content_id,
    NULL::VARCHAR AS country, NULL::VARCHAR AS age_band
FROM play_facts
UNION ALL
SELECT 'user_static_dim', user_id, signup_date, NULL, country, NULL FROM user_static_dim
UNION ALL
SELECT 'user_dynamic_dim', user_id, valid_from, NULL, NULL, age_band FROM user_dynamic_dim
