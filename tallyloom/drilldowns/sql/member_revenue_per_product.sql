SELECT product_name, sum(price) AS revenue
FROM menu_sales JOIN members USING (customer_id) JOIN menu USING (product_id) GROUP BY ALL
