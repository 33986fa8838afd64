-- The ten customers with the highest total profit.
WITH totals AS (
    SELECT customer_id, sum(profit) AS total
    FROM retail_rows
    WHERE customer_id IS NOT NULL AND profit IS NOT NULL
    GROUP BY customer_id
)
SELECT (row_number() OVER (ORDER BY total DESC, customer_id))::INT AS rank, customer_id,
    total::DOUBLE AS profit
FROM totals
QUALIFY rank <= 10
