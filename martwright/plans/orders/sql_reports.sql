-- The three named reports, stacked.
SELECT 'customer_orders' AS report, c_custkey::VARCHAR AS customer_id, c_name AS name,
    o_orderpriority AS detail, NULL::DOUBLE AS total
FROM orders JOIN customer ON o_custkey = c_custkey
UNION ALL
SELECT 'customer_spend', c_custkey::VARCHAR, c_name, NULL, sum(o_totalprice)
FROM orders JOIN customer ON o_custkey = c_custkey
GROUP BY c_custkey, c_name
UNION ALL
SELECT DISTINCT 'distinct_customers', customer_id, customer_name, NULL, NULL
FROM retail_rows
WHERE customer_id IS NOT NULL
