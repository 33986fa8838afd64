-- The ten most profitable order lines.
SELECT (row_number() OVER (ORDER BY r.profit DESC, row_id, order_id, product_id))::INT AS rank,
    row_id, order_id, product_id, r.profit::DOUBLE AS profit
FROM retail_rows AS r
WHERE r.profit IS NOT NULL
QUALIFY rank <= 10
