-- The accounts that start plays from several locations in at least three ten-minute slots.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(play_date, '\d{8}|\d{4}-\d\d-\d\d')
            THEN try_strptime(replace(play_date, '-', ''), '%Y%m%d')::DATE END AS play_day
    FROM play_facts
    WHERE play_day IS NOT NULL
),
slots AS (
    SELECT user_id, count(DISTINCT location_id) AS n_locations
    FROM dated
    WHERE user_id IS NOT NULL AND location_id <> '' AND play_minute BETWEEN 0 AND 1439
    GROUP BY user_id, play_day, play_minute // 10
)
SELECT user_id, count(*) AS n_slots, count(*) FILTER (n_locations > 1) AS n_shared_slots,
    max(n_locations) AS max_locations
FROM slots
GROUP BY user_id
HAVING n_shared_slots >= 3
