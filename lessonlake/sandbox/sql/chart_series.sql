-- One point per store and day.
SELECT lower(store_location) AS x, order_date, sum(amount) AS y, 'nominal' AS x_role, 'quantitative' AS y_role
FROM cafe_orders
WHERE status = 'completed'
GROUP BY ALL
