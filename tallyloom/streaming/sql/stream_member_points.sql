SELECT customer_id, count(*) AS item_count, sum(earned) AS points,
       max(order_date) AS last_order_date
FROM $member_earnings WHERE earned IS NOT NULL GROUP BY ALL
