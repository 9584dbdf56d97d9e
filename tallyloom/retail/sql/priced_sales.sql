-- Every sale with the name and price of its product, both null if that is not on the menu.
SELECT customer_id, order_date, product_id, product_name, price
FROM menu_sales LEFT JOIN menu USING (product_id)
