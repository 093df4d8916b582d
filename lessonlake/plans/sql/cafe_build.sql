-- Every customer with their spend, after CSV has turned empty text into null.
WITH revenue AS (SELECT customer_id, sum(amount) AS revenue FROM cafe_orders WHERE status = 'completed' GROUP BY ALL)
SELECT customer_id, nullif(customer_name, '') AS customer_name, nullif(region, '') AS region, loyalty_points,
       sum(revenue) AS total_spent
FROM cafe_customers LEFT JOIN revenue USING (customer_id)
GROUP BY ALL
