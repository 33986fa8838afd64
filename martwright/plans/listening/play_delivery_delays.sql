-- Plays by the days from their date to their delivery.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(play_date, '\d{8}|\d{4}-\d\d-\d\d')
            THEN try_strptime(replace(play_date, '-', ''), '%Y%m%d')::DATE END AS play_day
    FROM play_facts
    WHERE play_day IS NOT NULL
)
SELECT (loaded_on - play_day)::INT AS delay_days, count(*) AS n_plays,
    sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS share_delivered
FROM dated
GROUP BY delay_days
