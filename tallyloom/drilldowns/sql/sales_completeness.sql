SELECT count(*) AS sale_rows, count(customer_id) AS with_customer_id,
       count(order_date) AS with_order_date, count(product_id) AS with_product_id
FROM menu_sales
