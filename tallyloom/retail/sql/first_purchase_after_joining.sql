SELECT customer_id,
       (SELECT product_name FROM $priced_sales sale
        WHERE sale.customer_id = members.customer_id AND order_date > join_date
        ORDER BY order_date, product_id NULLS LAST LIMIT 1) AS product_name
FROM members
