-- Fact rows per age band.
WITH segments AS (
    SELECT segment_id,
        regexp_replace(replace(age_band, '"', ''), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS age_band
    FROM segment_dim
    WHERE age_band IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY line_no DESC) = 1
)
SELECT age_band, count(*) AS n_rows
FROM subscription_facts JOIN segments USING (segment_id)
GROUP BY age_band
