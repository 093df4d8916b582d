-- The narrowest type that fits the text of every filled field.
WITH fields AS (
    SELECT 'raw_orders' AS table_name, unnest(range(1, 7))::INT AS column_no,
           unnest(['order_id', 'customer_name', 'customer_id', 'order_date', 'amount', 'status']) AS column_name,
           nullif(unnest([order_id::TEXT, customer_name::TEXT, customer_id::TEXT, order_date::TEXT, amount::TEXT, status::TEXT]), '') AS field
    FROM (SELECT 1) LEFT JOIN raw_orders ON true
    UNION ALL
    SELECT 'cafe_orders' AS table_name, unnest(range(1, 7))::INT AS column_no,
           unnest(['order_id', 'customer_id', 'order_date', 'store_location', 'amount', 'status']) AS column_name,
           nullif(unnest([order_id::TEXT, customer_id::TEXT, order_date::TEXT, store_location::TEXT, amount::TEXT, status::TEXT]), '') AS field
    FROM (SELECT 1) LEFT JOIN cafe_orders ON true
    UNION ALL
    SELECT 'cafe_customers' AS table_name, unnest(range(1, 6))::INT AS column_no,
           unnest(['customer_id', 'customer_name', 'region', 'join_date', 'loyalty_points']) AS column_name,
           nullif(unnest([customer_id::TEXT, customer_name::TEXT, region::TEXT, join_date::TEXT, loyalty_points::TEXT]), '') AS field
    FROM (SELECT 1) LEFT JOIN cafe_customers ON true
)
SELECT table_name, column_no, column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN count(try_cast(field AS BIGINT)) FILTER (regexp_full_match(field, '[+-]?\d+')) = count(field) THEN 'bigint'
            WHEN bool_and(regexp_full_match(lower(field), '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan')) THEN 'double'
            WHEN count(CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d') AND field >= '0001' THEN try_cast(field AS DATE) END) = count(field) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(field) AS filled_fields
FROM fields
GROUP BY ALL
