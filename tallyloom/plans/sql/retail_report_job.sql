SELECT 'customer_spend' AS result_name, count(*) AS row_count FROM $customer_spend
UNION ALL SELECT 'customer_visits', count(*) FROM $customer_visits
UNION ALL SELECT 'first_purchases', count(*) FROM $first_purchases
UNION ALL SELECT 'top_products', count(*) FROM $top_products
UNION ALL SELECT 'favorite_products', count(*) FROM $favorite_products
UNION ALL SELECT 'first_purchase_after_joining', count(*) FROM $first_purchase_after_joining
UNION ALL SELECT 'last_purchase_before_joining', count(*) FROM $last_purchase_before_joining
UNION ALL SELECT 'pre_membership_spend', count(*) FROM $pre_membership_spend
UNION ALL SELECT 'loyalty_points', count(*) FROM $loyalty_points
UNION ALL SELECT 'promo_points', count(*) FROM $promo_points
