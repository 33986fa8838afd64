-- Each order's comment with its customer's name.
WITH customer_lines AS (
    SELECT line_no, string_split(regexp_replace(line_text, '\|$', ''), '|') AS f
    FROM export_lines
    WHERE file_name = 'customers.tbl'
),
order_lines AS (
    SELECT line_no, string_split(regexp_replace(line_text, '\|$', ''), '|') AS f
    FROM export_lines
    WHERE file_name = 'orders.tbl'
),
names AS (
    SELECT f[1] AS custkey, arg_max(f[2], line_no) AS name
    FROM customer_lines
    WHERE len(f) >= 2 AND f[1] <> ''
    GROUP BY ALL
)
SELECT custkey, name, f[-1] AS comment
FROM order_lines JOIN names ON f[2] = custkey
WHERE name <> ''
