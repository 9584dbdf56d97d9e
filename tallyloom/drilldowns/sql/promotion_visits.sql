SELECT customer_id, join_date, order_date
FROM members JOIN $visit_days USING (customer_id) WHERE order_date - join_date BETWEEN 0 AND 6
