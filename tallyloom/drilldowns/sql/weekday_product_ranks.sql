WITH sold AS (
    SELECT isodow(order_date) AS weekday, product_id, count(*) AS items FROM menu_sales GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY weekday ORDER BY items DESC) AS rank FROM sold
