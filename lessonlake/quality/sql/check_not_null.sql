-- The staged orders without an id.
SELECT 'order_id' AS column_name, customer_name, customer_id,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001' THEN try_cast(order_date AS DATE) END AS order_date,
       amount, lower(status) AS status
FROM raw_orders
WHERE amount IS NOT NULL AND order_id IS NULL
