SELECT date_trunc('month', order_date)::DATE AS month_start,
       count(DISTINCT customer_id) AS repeat_visitors
FROM $next_visits WHERE next_date <= last_day(order_date) GROUP BY ALL
