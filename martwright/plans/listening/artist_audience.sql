-- Each artist's plays, listeners, mean share heard and share of skipped plays.
WITH catalog AS (
    SELECT content_id, artist, length_sec
    FROM content_dim
    WHERE artist IS NOT NULL AND length_sec > 0
    QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY line_no DESC) = 1
),
timed AS (
    SELECT *,
        regexp_replace(replace(duration_sec, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g')
            AS duration_text,
        replace(coalesce(nullif(duration_text, ''), '0'), ',', '.') AS duration_number,
        try_cast(duration_number AS DOUBLE) AS duration
    FROM play_facts
    WHERE duration_sec IS NOT NULL
        AND regexp_full_match(duration_number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(duration) AND duration >= 0
)
SELECT artist, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners,
    avg(least(duration / length_sec, 1)) AS completion,
    count(*) FILTER (duration < 30) / n_plays AS skip_share
FROM timed JOIN catalog USING (content_id)
GROUP BY artist
