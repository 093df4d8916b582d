-- The verdicts of the orders lesson's four checks.
WITH staged AS (SELECT * FROM raw_orders WHERE amount IS NOT NULL),
repeated AS (SELECT order_id FROM staged GROUP BY order_id HAVING count(order_id) > 1),
spend AS (SELECT sum(amount) AS spent FROM staged WHERE lower(status) = 'completed' GROUP BY customer_id, customer_name)
SELECT check_no, model_name, column_name, check_name,
       CASE WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status, failures
FROM (
    SELECT 1, 'staging_orders', 'order_id', 'not_null', count(*) FROM staged WHERE order_id IS NULL
    UNION ALL SELECT 2, 'staging_orders', 'order_id', 'unique', count(*) FROM repeated
    UNION ALL SELECT 3, 'refined_orders', 'status', 'not_null', NULL
    UNION ALL SELECT 4, 'sales_summary', 'total_spent', 'not_null', count(*) FROM spend WHERE spent IS NULL
) AS checks (check_no, model_name, column_name, check_name, failures)
