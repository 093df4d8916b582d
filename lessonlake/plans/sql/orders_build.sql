-- Spend per customer, after CSV has turned empty names into null.
SELECT customer_id, nullif(customer_name, '') AS customer_name, count(order_id) AS total_orders, sum(amount)::BIGINT AS total_spent
FROM raw_orders
WHERE amount IS NOT NULL AND lower(status) = 'completed'
GROUP BY ALL
