-- The position of each row in ascending order of its order id.
SELECT row_number() OVER (ORDER BY order_id ASC NULLS LAST, row_id) AS position,
    order_id, row_id
FROM retail_rows
