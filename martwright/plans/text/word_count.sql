-- Occurrences of each whitespace-separated word.
WITH counts AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[^ \t-\r]+')) AS word FROM documents)
    GROUP BY word
)
SELECT word, n FROM counts
