SELECT rpad(lower(monthname(order_date)), 9, ' ') AS month, count(*) AS items
FROM menu_sales GROUP BY ALL
