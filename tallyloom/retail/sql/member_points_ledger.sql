WITH days AS (
    SELECT customer_id, order_date, sum(earned) AS points
    FROM $member_earnings WHERE earned IS NOT NULL GROUP BY ALL
)
SELECT *, sum(points) OVER (PARTITION BY customer_id ORDER BY order_date) AS points_balance
FROM days
