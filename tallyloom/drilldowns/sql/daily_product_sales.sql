SELECT order_date, product_id, count(*) AS items FROM menu_sales GROUP BY ALL
