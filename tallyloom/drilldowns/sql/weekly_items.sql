SELECT date_trunc('week', order_date)::DATE AS week_start, count(*) AS items
FROM menu_sales GROUP BY ALL
