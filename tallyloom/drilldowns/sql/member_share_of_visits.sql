SELECT date_trunc('month', order_date)::DATE AS month_start,
       (2000 * count(*) FILTER (order_date >= join_date) + count(*)) // (2 * count(*)) / 10
           AS member_share
FROM $visit_days LEFT JOIN members USING (customer_id) GROUP BY ALL
