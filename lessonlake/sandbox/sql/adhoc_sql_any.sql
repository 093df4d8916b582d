-- The answer to the example statement: monthly revenue per channel.
WITH sales AS (
    SELECT 'shop' AS channel, order_date, amount::DECIMAL(18, 2) AS amount FROM raw_orders WHERE lower(status) = 'completed'
    UNION ALL
    SELECT 'cafe', order_date, try_cast(amount::TEXT AS DECIMAL(18, 2))
    FROM cafe_orders SEMI JOIN cafe_customers USING (customer_id)
    WHERE status = 'completed'
),
monthly AS (
    SELECT channel, order_date[:7] AS order_month, count(*) AS order_count, sum(amount) AS total
    FROM sales
    WHERE regexp_matches(order_date, '^\d{4}-(0[1-9]|1[0-2])')
    GROUP BY ALL
)
SELECT channel, order_month, order_count, total::DOUBLE AS revenue,
       (total - lag(total) OVER (PARTITION BY channel ORDER BY order_month))::DOUBLE AS revenue_change,
       total::DOUBLE / nullif(sum(total) OVER (PARTITION BY order_month), 0)::DOUBLE AS share_of_month
FROM monthly
