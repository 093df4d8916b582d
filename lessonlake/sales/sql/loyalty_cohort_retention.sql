-- Each cohort's active members, month by month.
WITH sales AS (
    SELECT customer_id, lower(store_location) AS store_location, amount,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001' THEN try_cast(order_date AS DATE) END AS order_date
    FROM cafe_orders
    WHERE status = 'completed'
),
members AS (
    SELECT customer_id, date_trunc('month', min(
        CASE WHEN regexp_full_match(join_date, '\d{4}-\d\d-\d\d') AND join_date >= '0001' THEN try_cast(join_date AS DATE) END
    ))::DATE AS cohort_month
    FROM cafe_customers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS active_members, active_members / cohort_size AS retention
FROM sized JOIN sales USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size
