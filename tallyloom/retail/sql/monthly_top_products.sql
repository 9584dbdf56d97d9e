WITH sold AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, product_name,
           count(*) AS item_count, coalesce(sum(price), 0) AS revenue
    FROM $priced_sales WHERE order_date IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
)
SELECT month_start, product_name,
       rank() OVER (PARTITION BY month_start ORDER BY item_count DESC) AS rank,
       item_count, revenue,
       100 * item_count / sum(item_count) OVER (PARTITION BY month_start) AS percentage
FROM sold QUALIFY rank <= 10
