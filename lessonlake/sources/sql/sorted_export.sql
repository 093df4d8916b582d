-- Each order's place when sorted by name and id.
SELECT row_number() OVER (ORDER BY customer_name NULLS LAST, order_id NULLS LAST) AS row_no, customer_name, order_id
FROM raw_orders
