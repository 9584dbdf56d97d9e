SELECT product_id, sum(points) AS points_issued
FROM menu_sales JOIN $product_points_view USING (product_id) GROUP BY ALL
