-- Total sales per order date and state.
SELECT order_date, state, sum(sales)::DOUBLE AS sales
FROM retail_rows
GROUP BY order_date, state
