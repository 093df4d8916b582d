-- The customers whose completed orders carry several names.
WITH names AS (
    SELECT customer_id, customer_name, sum(amount) AS spent,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, customer_name NULLS LAST) AS place
    FROM raw_orders
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND lower(status) = 'completed'
    GROUP BY customer_id, customer_name
)
SELECT customer_id, count(*) AS name_count, max(customer_name) FILTER (place = 1) AS main_name,
       sum(spent)::BIGINT AS total_spent, (sum(spent) FILTER (place > 1))::BIGINT AS spent_under_other_names
FROM names
GROUP BY customer_id
HAVING count(*) > 1
