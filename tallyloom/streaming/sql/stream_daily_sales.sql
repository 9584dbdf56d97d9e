SELECT order_date, count(product_id) AS item_count, count(DISTINCT customer_id) AS visitor_count,
       coalesce(sum(price), 0) AS revenue
FROM $priced_sales WHERE order_date IS NOT NULL GROUP BY ALL
