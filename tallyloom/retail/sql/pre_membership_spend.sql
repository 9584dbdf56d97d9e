SELECT customer_id, count(product_id) AS total_items, sum(price) AS total_amount
FROM members JOIN $priced_sales USING (customer_id)
WHERE order_date < join_date GROUP BY ALL
