SELECT date_trunc('month', order_date)::DATE AS month_start,
       count(DISTINCT customer_id) AS buyers, count(*) AS items
FROM menu_sales GROUP BY ALL
