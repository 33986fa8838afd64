-- Plays, listeners and cancellations per month and age band.
WITH age_bands AS (
    SELECT user_id,
        regexp_replace(replace(age_band, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS age_band
    FROM user_dynamic_dim
    WHERE age_band IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
),
segments AS (
    SELECT segment_id,
        regexp_replace(replace(age_band, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS age_band
    FROM segment_dim
    WHERE age_band IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY line_no DESC) = 1
),
dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(play_date, '\d{8}|\d{4}-\d\d-\d\d')
            THEN try_strptime(replace(play_date, '-', ''), '%Y%m%d')::DATE END AS play_day
    FROM play_facts
    WHERE play_day IS NOT NULL
),
listening AS (
    SELECT date_trunc('month', play_day)::DATE AS month, age_band, count(*) AS plays,
        count(DISTINCT user_id) AS listeners
    FROM dated JOIN age_bands USING (user_id)
    GROUP BY ALL
),
churn AS (
    SELECT date_trunc('month', DATE '2022-12-31' + day_no)::DATE AS month, age_band,
        sum(cancellations) AS lost
    FROM subscription_facts JOIN segments USING (segment_id)
    WHERE day_no IS NOT NULL
    GROUP BY ALL
)
SELECT month, age_band, coalesce(plays, 0) AS n_plays, coalesce(listeners, 0) AS n_listeners,
    coalesce(lost, 0)::BIGINT AS cancellations
FROM listening FULL JOIN churn USING (month, age_band)
WHERE age_band <> 'Inconnu'
