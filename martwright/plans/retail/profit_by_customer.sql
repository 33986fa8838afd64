-- Total profit per customer.
SELECT customer_id, sum(profit)::DOUBLE AS profit FROM retail_rows GROUP BY customer_id
