WITH baskets AS (
    SELECT order_date, count(product_id) AS items
    FROM menu_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, order_date
)
SELECT date_trunc('month', order_date)::DATE AS month_start,
       quantile_cont(items, 0.5) AS median, quantile_cont(items, 0.95) AS percentile_95
FROM baskets GROUP BY ALL
