SELECT customer_id, sum(price) AS total_spent FROM $priced_sales GROUP BY ALL
