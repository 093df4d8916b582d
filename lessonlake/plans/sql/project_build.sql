-- The size of each relation of both lessons.
WITH refined AS (SELECT * FROM raw_orders WHERE amount IS NOT NULL AND lower(status) = 'completed'),
sales AS (SELECT DISTINCT customer_id, nullif(lower(store_location), '') FROM cafe_orders WHERE status = 'completed'),
profiles AS (SELECT DISTINCT customer_id, nullif(customer_name, ''), nullif(region, ''), loyalty_points FROM cafe_customers)
SELECT relation_name, kind, 'success' AS status, row_count
FROM (
    SELECT 'raw_orders', 'seed', count(*) FROM raw_orders
    UNION ALL SELECT 'cafe_orders', 'seed', count(*) FROM cafe_orders
    UNION ALL SELECT 'cafe_customers', 'seed', count(*) FROM cafe_customers
    UNION ALL SELECT 'staging_orders', 'view', count(*) FROM raw_orders WHERE amount IS NOT NULL
    UNION ALL SELECT 'refined_orders', 'table', count(*) FROM refined
    UNION ALL SELECT 'sales_summary', 'table', count(*) FROM (SELECT DISTINCT customer_id, nullif(customer_name, '') FROM refined)
    UNION ALL SELECT 'raw_cafe_orders', 'table', count(*) FROM cafe_orders
    UNION ALL SELECT 'stg_cafe_orders', 'table', count(*) FROM cafe_orders
    UNION ALL SELECT 'raw_cafe_customers', 'table', count(*) FROM cafe_customers
    UNION ALL SELECT 'stg_cafe_customers', 'table', count(*) FROM cafe_customers
    UNION ALL SELECT 'fact_sales', 'table', count(*) FROM sales
    UNION ALL SELECT 'dim_customers', 'table', count(*) FROM profiles
) AS counted (relation_name, kind, row_count)
