-- Occurrences of each long, frequent word, without case or punctuation.
WITH counts AS (
    SELECT lower(token) AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[\pL\pN]+')) AS token FROM documents)
    WHERE length(token) >= 4
    GROUP BY word HAVING n >= 4
)
SELECT word, n FROM counts
