SELECT customer_id, product_name, item_freq
FROM $ranked_products_view
QUALIFY item_freq = max(item_freq) OVER (PARTITION BY customer_id)
