-- Different products and total units per order.
SELECT order_id, count(DISTINCT product_id) AS distinct_products,
    sum(quantity)::DOUBLE AS total_quantity
FROM retail_rows
GROUP BY order_id
