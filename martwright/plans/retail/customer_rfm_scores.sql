-- The fifth of all customers that each one is in, by last order, number of orders and sales.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS day
    FROM retail_rows
    WHERE customer_id IS NOT NULL AND day IS NOT NULL
),
customers AS (
    SELECT customer_id, max(day) AS last_order, count(DISTINCT order_id) AS n_orders,
        coalesce(sum(sales), 0)::DOUBLE AS sales, count(*) OVER () AS n
    FROM dated
    GROUP BY customer_id
)
SELECT customer_id, last_order, n_orders, sales,
    (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // n)::INTEGER AS recency,
    (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // n)::INTEGER AS frequency,
    (1 + 5 * (rank() OVER (ORDER BY sales) - 1) // n)::INTEGER AS monetary
FROM customers
