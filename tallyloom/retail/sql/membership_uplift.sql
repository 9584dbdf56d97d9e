WITH sides AS (
    SELECT customer_id, join_date, order_date, price,
           join_date - order_date BETWEEN 1 AND 30 AS is_before,
           order_date - join_date BETWEEN 1 AND 30 AS is_after
    FROM members LEFT JOIN $priced_sales USING (customer_id)
    WHERE join_date IS NOT NULL
)
SELECT date_trunc('month', join_date)::DATE AS join_month,
       count(DISTINCT customer_id) AS member_count,
       count(DISTINCT (customer_id, order_date)) FILTER (is_before) AS visit_days_before,
       count(DISTINCT (customer_id, order_date)) FILTER (is_after) AS visit_days_after,
       coalesce(sum(price) FILTER (is_before), 0) AS spend_before,
       coalesce(sum(price) FILTER (is_after), 0) AS spend_after
FROM sides GROUP BY ALL
