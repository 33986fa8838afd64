-- Total sales per order date and category.
SELECT order_date, category, sum(sales)::DOUBLE AS sales
FROM retail_rows
GROUP BY order_date, category
