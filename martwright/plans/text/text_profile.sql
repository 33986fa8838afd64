-- Lines, words and different words of all texts.
WITH counts AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[^ \t-\r]+')) AS word FROM documents)
    GROUP BY word
)
SELECT
    (
        SELECT coalesce(sum(len(regexp_extract_all(text, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+'))), 0)
        FROM documents
    )::BIGINT AS n_lines,
    coalesce(sum(n), 0)::BIGINT AS n_tokens,
    count(*) AS n_distinct
FROM counts
