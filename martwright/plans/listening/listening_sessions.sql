-- Each user's runs of plays that start at most 30 minutes apart.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(play_date, '\d{8}|\d{4}-\d\d-\d\d')
            THEN try_strptime(replace(play_date, '-', ''), '%Y%m%d')::DATE END AS play_day
    FROM play_facts
    WHERE play_day IS NOT NULL
),
starts AS (
    SELECT user_id, content_id, play_day + to_minutes(play_minute) AS started
    FROM dated
    WHERE user_id IS NOT NULL AND play_minute BETWEEN 0 AND 1439
),
breaks AS (
    SELECT *,
        started - lag(started) OVER (PARTITION BY user_id ORDER BY started) > INTERVAL 30 MINUTE
            AS after_break
    FROM starts
),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY started) AS sitting
    FROM breaks
)
SELECT user_id, min(started) AS session_start, max(started) AS session_end,
    count(*) AS n_plays, count(DISTINCT content_id) AS n_contents
FROM numbered
GROUP BY user_id, sitting
