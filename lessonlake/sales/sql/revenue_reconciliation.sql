-- Each store's orders by what becomes of them.
SELECT lower(store_location) AS store_location,
       CASE WHEN status <> 'completed' AND trim(lower(status), ' ') = 'completed' THEN 'status_spelling'
            WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed'
            WHEN isfinite(amount) IS NOT TRUE THEN 'no_amount'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN listings IS NULL THEN 'unknown_customer'
            WHEN listings > 1 THEN 'repeated_customer'
            ELSE 'counted_once' END AS outcome,
       count(*) AS order_count,
       sum(CASE WHEN isfinite(amount) THEN amount::TEXT::DECIMAL(28, 2) END)::DECIMAL(28, 2) AS amount_total
FROM cafe_orders LEFT JOIN (SELECT customer_id, count(*) AS listings FROM cafe_customers GROUP BY ALL) USING (customer_id)
GROUP BY ALL
