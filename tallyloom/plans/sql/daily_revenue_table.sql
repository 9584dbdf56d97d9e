SELECT order_date, coalesce(sum(price), 0) AS revenue
FROM $priced_sales WHERE order_date IS NOT NULL GROUP BY ALL
