-- The last exported row of each content id, and whether its rows disagree.
SELECT content_id, line_no, title, artist, genre, count(*) OVER same_id AS n_rows,
    count(DISTINCT (title, artist, genre)) OVER same_id > 1 AS conflicting
FROM content_dim
WHERE content_id IS NOT NULL
WINDOW same_id AS (PARTITION BY content_id)
QUALIFY line_no = max(line_no) OVER same_id
