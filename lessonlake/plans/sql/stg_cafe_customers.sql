-- Customers with a typed join date.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(join_date, '\d{4}-\d\d-\d\d') AND join_date >= '0001' THEN try_cast(join_date AS DATE) END AS join_date
)
FROM cafe_customers
