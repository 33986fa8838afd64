-- Each country's ten most streamed items per month.
WITH countries AS (
    SELECT user_id,
        regexp_replace(replace(country, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS country
    FROM user_static_dim
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
),
dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(play_date, '\d{8}|\d{4}-\d\d-\d\d')
            THEN try_strptime(replace(play_date, '-', ''), '%Y%m%d')::DATE END AS play_day
    FROM play_facts
    WHERE play_day IS NOT NULL
),
totals AS (
    SELECT date_trunc('month', play_day)::DATE AS month, country, content_id,
        sum(coalesce(nb_stream, 0))::BIGINT AS n_streams
    FROM dated JOIN countries USING (user_id)
    WHERE country <> 'Inconnu' AND content_id IS NOT NULL
    GROUP BY ALL
),
titles AS (
    SELECT content_id, arg_max(title, line_no) AS title FROM content_dim GROUP BY content_id
)
SELECT month, country,
    (row_number() OVER (PARTITION BY month, country ORDER BY n_streams DESC, content_id))::INT
        AS rank,
    content_id, title, n_streams
FROM totals LEFT JOIN titles USING (content_id)
QUALIFY rank <= 10
