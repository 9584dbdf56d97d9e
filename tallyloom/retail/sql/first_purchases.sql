SELECT DISTINCT customer_id, product_name
FROM $priced_sales
QUALIFY order_date IS NOT DISTINCT FROM min(order_date) OVER (PARTITION BY customer_id)
