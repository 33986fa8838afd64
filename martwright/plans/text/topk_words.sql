-- The ten most frequent whitespace-separated words.
WITH counts AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[^ \t-\r]+')) AS word FROM documents)
    GROUP BY word
)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n
FROM counts
QUALIFY rank <= 10
