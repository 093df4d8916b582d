-- What becomes of each café model when a bad date is an error.
WITH orders AS (
    SELECT count(*) AS size, count(order_date) - count(
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001' THEN try_cast(order_date AS DATE) END
    ) AS bad
    FROM cafe_orders
),
customers AS (
    SELECT count(*) AS size, count(join_date) - count(
        CASE WHEN regexp_full_match(join_date, '\d{4}-\d\d-\d\d') AND join_date >= '0001' THEN try_cast(join_date AS DATE) END
    ) AS bad
    FROM cafe_customers
),
sales AS (SELECT DISTINCT customer_id, lower(store_location) FROM cafe_orders WHERE status = 'completed'),
profiles AS (SELECT DISTINCT customer_id, customer_name, region, loyalty_points FROM cafe_customers)
SELECT model_name, CASE WHEN bad_rows > 0 THEN 'error' WHEN bad_above > 0 THEN 'skipped' ELSE 'success' END AS status,
       bad_rows, CASE WHEN status = 'success' THEN size END AS row_count
FROM (
    SELECT 'raw_cafe_orders', 0, 0, size FROM orders
    UNION ALL SELECT 'raw_cafe_customers', 0, 0, size FROM customers
    UNION ALL SELECT 'stg_cafe_orders', bad, 0, size FROM orders
    UNION ALL SELECT 'stg_cafe_customers', bad, 0, size FROM customers
    UNION ALL SELECT 'fact_sales', 0, (SELECT bad FROM orders), count(*) FROM sales
    UNION ALL SELECT 'dim_customers', 0, (SELECT bad FROM orders) + (SELECT bad FROM customers), count(*) FROM profiles
) AS models (model_name, bad_rows, bad_above, size)
