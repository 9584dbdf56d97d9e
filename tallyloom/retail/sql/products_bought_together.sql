WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT * FROM menu_sales WHERE COLUMNS(*) IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
       count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM items)
           / min(a.holding) / min(b.holding) AS lift
FROM items a JOIN items b USING (customer_id, order_date)
WHERE a.product_id < b.product_id GROUP BY product_a, product_b
