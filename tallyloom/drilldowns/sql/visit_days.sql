-- The distinct days on which each customer bought something.
SELECT DISTINCT customer_id, order_date
FROM menu_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
