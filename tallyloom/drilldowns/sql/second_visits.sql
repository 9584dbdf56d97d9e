SELECT customer_id, min(next_date) AS order_date
FROM $next_visits WHERE next_date IS NOT NULL GROUP BY ALL
