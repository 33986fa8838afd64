-- The most frequent cleaned word of five or more characters.
WITH counts AS (
    SELECT lower(token) AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[\pL\pN]+')) AS token FROM documents)
    WHERE length(token) >= 5
    GROUP BY word HAVING n >= 10
)
SELECT word, n FROM counts ORDER BY n DESC, word LIMIT 1
