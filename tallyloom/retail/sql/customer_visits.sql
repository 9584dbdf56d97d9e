SELECT customer_id, count(*) FILTER (order_date IS NOT NULL) AS visit_count
FROM menu_sales GROUP BY ALL
