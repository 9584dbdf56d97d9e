SELECT customer_id, sum(price * if(product_id = 1, 20, 10)) AS points
FROM $priced_sales GROUP BY ALL
