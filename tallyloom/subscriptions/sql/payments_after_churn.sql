SELECT payment.customer_id, count(*) AS payment_count, coalesce(sum(amount), 0) AS refund_amount,
       min(payment.start_date) AS first_date, max(payment.start_date) AS last_date
FROM $payment_schedule payment ASOF JOIN $daily_plans held
  ON payment.customer_id = held.customer_id AND payment.start_date >= held.start_date
WHERE held.plan_name = 'churn' GROUP BY ALL
