SELECT count(product_id) AS purchase_feq, product_name
FROM $priced_sales GROUP BY ALL
ORDER BY purchase_feq DESC, product_name NULLS LAST LIMIT 1
