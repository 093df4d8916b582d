-- The date texts of each export that are not a real day written YYYY-MM-DD.
SELECT table_name, date_text, count(*) AS row_count
FROM (
    SELECT 'raw_orders', order_date FROM raw_orders
    UNION ALL SELECT 'cafe_orders', order_date FROM cafe_orders
    UNION ALL SELECT 'cafe_customers', join_date FROM cafe_customers
) AS dates (table_name, date_text)
WHERE date_text IS NOT NULL
  AND NOT (regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001' AND try_cast(date_text AS DATE) IS NOT NULL)
GROUP BY ALL
