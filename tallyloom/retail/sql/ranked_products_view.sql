WITH bought AS (
    SELECT customer_id, product_name, count(product_id) AS item_freq FROM $priced_sales GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY item_freq DESC) AS rank FROM bought
