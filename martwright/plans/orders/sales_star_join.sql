-- Each order line with its customer and product.
SELECT l_orderkey AS order_id, c_custkey AS customer_id, c_name AS customer_name,
    p_partkey AS product_id, p_name AS product_name, l_quantity AS quantity,
    l_extendedprice AS amount
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN part ON l_partkey = p_partkey
