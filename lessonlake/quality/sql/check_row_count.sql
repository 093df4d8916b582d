-- Expected and stored row counts.
SELECT *, coalesce(row_count = expected_rows, false) AS passed
FROM (
    SELECT 'staging_orders', count(*), count(amount) FROM raw_orders
    UNION ALL SELECT 'stg_cafe_orders', count(*), count(*) FROM cafe_orders
    UNION ALL SELECT 'refined_orders', 4, count(*) FROM raw_orders WHERE amount IS NOT NULL AND lower(status) = 'completed'
    UNION ALL SELECT 'unbuilt_model', 4, NULL
) AS checks (model_name, expected_rows, row_count)
