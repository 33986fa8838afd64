-- Monthly sales, year-to-date sales and growth per state and category.
WITH dated AS (
    SELECT state, category, sales,
        CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS day
    FROM retail_rows
    WHERE state IS NOT NULL AND category IS NOT NULL AND sales IS NOT NULL AND day IS NOT NULL
),
monthly AS (
    SELECT state, category, date_trunc('month', day)::DATE AS month, sum(sales) AS total
    FROM dated
    GROUP BY ALL
)
SELECT m.state, m.category, m.month, m.total::DOUBLE AS sales,
    (sum(m.total) OVER (PARTITION BY m.state, m.category, year(m.month) ORDER BY m.month))::DOUBLE
        AS sales_ytd,
    CASE WHEN earlier.total > 0 THEN m.total::DOUBLE / earlier.total::DOUBLE - 1 END AS growth
FROM monthly AS m
LEFT JOIN monthly AS earlier
    ON earlier.state = m.state AND earlier.category = m.category
    AND earlier.month = m.month - INTERVAL 1 YEAR
