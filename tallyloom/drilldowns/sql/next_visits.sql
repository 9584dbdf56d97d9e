SELECT *, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date
FROM $visit_days
