-- Product pairs that share three or more orders, with their lift.
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT order_id, product_id FROM retail_rows)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
    count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.support * b.support) AS lift
FROM contents AS a JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 3
