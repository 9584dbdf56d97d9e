SELECT customer_id, order_date, product_name, dense_rank() OVER visits AS rank
FROM $priced_sales
WINDOW visits AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST)
