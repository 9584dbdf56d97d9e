SELECT customer_id, count(*) FILTER (order_date > join_date) AS visit_days
FROM members LEFT JOIN $visit_days USING (customer_id) GROUP BY ALL
