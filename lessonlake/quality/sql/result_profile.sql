-- The logical size of each export.
SELECT result_name, row_count, column_count, size::BIGINT AS logical_bytes, size / 1024 AS size_kb
FROM (
    SELECT 'raw_orders', count(*), 6,
           8 * count(order_id)
           + coalesce(sum(strlen(customer_name)), 0)
           + 8 * count(customer_id)
           + coalesce(sum(strlen(order_date)), 0)
           + 4 * count(amount)
           + coalesce(sum(strlen(status)), 0)
    FROM raw_orders
    UNION ALL
    SELECT 'cafe_orders', count(*), 6,
           8 * count(order_id)
           + 8 * count(customer_id)
           + coalesce(sum(strlen(order_date)), 0)
           + coalesce(sum(strlen(store_location)), 0)
           + 8 * count(amount)
           + coalesce(sum(strlen(status)), 0)
    FROM cafe_orders
    UNION ALL
    SELECT 'cafe_customers', count(*), 5,
           8 * count(customer_id)
           + coalesce(sum(strlen(customer_name)), 0)
           + coalesce(sum(strlen(region)), 0)
           + coalesce(sum(strlen(join_date)), 0)
           + 4 * count(loyalty_points)
    FROM cafe_customers
) AS results (result_name, row_count, column_count, size)
