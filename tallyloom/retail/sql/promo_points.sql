SELECT customer_id, sum(earned) AS points
FROM $member_earnings WHERE order_date <= DATE '2021-01-31' GROUP BY ALL
