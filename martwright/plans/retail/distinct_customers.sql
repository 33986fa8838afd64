-- Each spelling of each customer, once.
SELECT DISTINCT customer_id, customer_name FROM retail_rows WHERE customer_id IS NOT NULL
