-- Each store's ten best registered customers.
WITH spend AS (
    SELECT lower(store_location) AS store_location, customer_id, sum(amount::TEXT::DECIMAL(28, 2))::DECIMAL(28, 2) AS revenue
    FROM cafe_orders
    WHERE status = 'completed' AND isfinite(amount)
    GROUP BY ALL
),
shared AS (SELECT *, sum(revenue) OVER (PARTITION BY store_location) AS total FROM spend)
SELECT store_location, (row_number() OVER (PARTITION BY store_location ORDER BY revenue DESC, customer_id))::INT AS spend_rank,
       customer_id, revenue, revenue::DOUBLE / nullif(total, 0)::DOUBLE AS revenue_share
FROM shared SEMI JOIN cafe_customers USING (customer_id)
QUALIFY spend_rank <= 10
