-- Each store's days, with the week up to each.
WITH sales AS (
    SELECT customer_id, lower(store_location) AS store_location, amount,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001' THEN try_cast(order_date AS DATE) END AS order_date
    FROM cafe_orders
    WHERE status = 'completed'
)
SELECT store_location, order_date, count(*) AS total_orders, count(DISTINCT customer_id) AS buyers, sum(amount) AS revenue,
       sum(sum(amount)) OVER (PARTITION BY store_location ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d
FROM sales
WHERE order_date IS NOT NULL
GROUP BY store_location, order_date
