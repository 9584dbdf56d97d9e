WITH customers AS (
    SELECT customer_id FROM menu_sales WHERE customer_id IS NOT NULL
    UNION SELECT customer_id FROM members
), favorites AS (
    SELECT customer_id, product_id AS favorite
    FROM menu_sales WHERE product_id IS NOT NULL GROUP BY customer_id, product_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_id) = 1
)
SELECT customer_id,
       customer_id IN (SELECT customer_id FROM members) AS is_member,
       count(DISTINCT order_date) AS visit_days,
       min(order_date) AS first_date,
       max(order_date) AS last_date,
       count(product_id) AS total_items,
       coalesce(sum(price), 0) AS total_spent,
       coalesce(sum(price * if(product_id = 1, 20, 10)), 0) AS points,
       min(favorite) AS favorite_product_id
FROM customers LEFT JOIN $priced_sales USING (customer_id) LEFT JOIN favorites USING (customer_id)
GROUP BY customer_id
