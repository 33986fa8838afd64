-- Daily totals per content item, over all deliveries at once.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(play_date, '\d{8}|\d{4}-\d\d-\d\d')
            THEN try_strptime(replace(play_date, '-', ''), '%Y%m%d')::DATE END AS play_day
    FROM play_facts
    WHERE play_day IS NOT NULL
)
SELECT play_day, content_id, count(*) AS n_plays,
    sum(coalesce(nb_stream, 0))::BIGINT AS n_streams, max(loaded_on) AS last_loaded_on
FROM dated
WHERE content_id IS NOT NULL
GROUP BY ALL
