-- All customers by total profit, under their most used name.
WITH totals AS (
    SELECT customer_id, sum(profit) AS total
    FROM retail_rows
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
names AS (
    SELECT customer_id, customer_name
    FROM retail_rows
    WHERE customer_name IS NOT NULL
    GROUP BY customer_id, customer_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, customer_name) = 1
)
SELECT row_number() OVER (ORDER BY total DESC NULLS LAST, customer_id) AS position,
    customer_id, customer_name, total::DOUBLE AS profit
FROM totals LEFT JOIN names USING (customer_id)
