-- Till orders with a typed date and a lower-case store.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001' THEN try_cast(order_date AS DATE) END AS order_date,
    lower(store_location) AS store_location
)
FROM cafe_orders
