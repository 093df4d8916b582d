-- The ids that several staged orders share.
SELECT order_id, count(*) AS occurrences
FROM raw_orders
WHERE amount IS NOT NULL AND order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
