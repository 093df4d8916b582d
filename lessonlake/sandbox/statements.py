"""Analytical SQL queries over the exports. Table names are unqualified, so they run in any tenant's schema."""

# Completed cafe sales by customer region and store.
# Both sides are pre-aggregated per customer, so duplicates multiply the counts instead of fanning out the join.
SALES_BY_REGION_AND_STORE = """
WITH sales AS (
    SELECT customer_id, lower(store_location) AS store_location, count(*) AS orders, sum(amount) AS amount
    FROM cafe_orders
    WHERE status = 'completed'
    GROUP BY ALL
),
cards AS (SELECT customer_id, region, count(*) AS listings FROM cafe_customers GROUP BY ALL)
SELECT region, store_location, sum(orders * listings) AS order_count, count(*) AS buyers,
       sum(amount * listings) AS revenue
FROM sales JOIN cards USING (customer_id)
GROUP BY region, store_location
"""

# Monthly revenue from the shop and from cafe card holders, with month-over-month change and share of the total.
MONTHLY_REVENUE_BY_CHANNEL = """
WITH per_card AS (
    SELECT customer_id, left(order_date, 7) AS order_month,
           count(*) AS orders, sum(try_cast(amount AS DECIMAL(18, 2))) AS amount
    FROM cafe_orders
    WHERE status = 'completed'
    GROUP BY ALL
),
monthly AS (
    SELECT 'shop' AS channel, left(order_date, 7) AS order_month, count(*) AS order_count, sum(amount) AS total
    FROM raw_orders
    WHERE lower(status) = 'completed'
    GROUP BY ALL
    UNION ALL
    SELECT 'cafe', order_month, sum(orders), sum(amount)
    FROM per_card JOIN (SELECT DISTINCT customer_id FROM cafe_customers) USING (customer_id)
    GROUP BY ALL
)
SELECT channel, order_month, order_count, double(total) AS revenue,
       double(total - lag(total) OVER (PARTITION BY channel ORDER BY order_month)) AS revenue_change,
       try_divide(double(total), double(sum(total) OVER (PARTITION BY order_month))) AS share_of_month
FROM monthly
WHERE order_month RLIKE '^[0-9]{4}-(0[1-9]|1[0-2])'
"""
