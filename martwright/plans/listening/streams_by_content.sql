-- Total streams per content item.
WITH genres AS (
    SELECT content_id,
        regexp_replace(replace(genre, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS genre
    FROM content_dim
    WHERE genre IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY line_no DESC) = 1
)
SELECT content_id, genre, sum(coalesce(nb_stream, 0))::BIGINT AS n_streams
FROM play_facts JOIN genres USING (content_id)
GROUP BY ALL
