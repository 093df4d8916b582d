-- Completed orders per customer and store.
SELECT customer_id, lower(store_location) AS store_location,
       count(*) AS total_orders, sum(amount) AS total_revenue, sum(amount) / nullif(count(amount), 0) AS avg_order_value
FROM cafe_orders
WHERE status = 'completed'
GROUP BY ALL
