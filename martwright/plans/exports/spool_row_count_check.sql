-- Data lines of each spooled query against its row-count footer.
WITH lines AS (
    SELECT *,
        max(line_no) FILTER (starts_with(line_text, 'SQL> SELECT'))
            OVER (PARTITION BY file_name ORDER BY line_no) AS start_line,
        regexp_extract(line_text, '^(\d{1,18}) lignes selectionnees\.$', 1) AS footer
    FROM export_lines
)
SELECT file_name, start_line,
    count(*) FILTER (
        footer = '' AND NOT regexp_matches(line_text, '^( *$|SQL>)')
        AND NOT starts_with(replace(line_text, '"', ''), 'ID_')
    ) AS n_data,
    (arg_max(footer, line_no) FILTER (footer <> ''))::BIGINT AS n_claimed,
    CASE
        WHEN n_claimed IS NULL THEN 'no_footer'
        WHEN n_claimed = n_data THEN 'complete'
        ELSE 'mismatch'
    END AS status
FROM lines
WHERE start_line IS NOT NULL
GROUP BY file_name, start_line
