WITH counts AS (
    SELECT product_id, count(DISTINCT customer_id) AS buyers,
           (SELECT count(DISTINCT customer_id) FROM menu_sales) AS customers
    FROM menu_sales GROUP BY product_id
)
SELECT product_id, buyers, (2000 * buyers + customers) // nullif(2 * customers, 0) / 10 AS reach
FROM counts
