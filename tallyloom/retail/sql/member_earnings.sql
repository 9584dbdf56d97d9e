-- Every dated sale of a menu product to a member, with the promotion points that it earns.
SELECT customer_id, order_date,
       price * if(product_name = 'sushi' OR order_date - join_date BETWEEN 0 AND 6, 20, 10)
           AS earned
FROM menu_sales JOIN menu USING (product_id) JOIN members USING (customer_id)
WHERE order_date IS NOT NULL
