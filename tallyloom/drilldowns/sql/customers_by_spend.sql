SELECT * FROM $customer_spend ORDER BY total_spent DESC NULLS LAST, customer_id NULLS LAST
