SELECT product_id, (price * if(product_id = 1, 20, 10))::DECIMAL(38, 2) AS points FROM menu
