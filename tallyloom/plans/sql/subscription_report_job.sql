SELECT 'customer_journeys' AS result_name, count(*) AS row_count FROM $customer_journeys
UNION ALL SELECT 'subscriber_count', count(*) FROM $subscriber_count
UNION ALL SELECT 'trial_starts_by_month', count(*) FROM $trial_starts_by_month
UNION ALL SELECT 'plan_events_after_year', count(*) FROM $plan_events_after_year
UNION ALL SELECT 'churn_rate', count(*) FROM $churn_rate
UNION ALL SELECT 'post_trial_churn', count(*) FROM $post_trial_churn
UNION ALL SELECT 'post_trial_conversion', count(*) FROM $post_trial_conversion
UNION ALL SELECT 'plan_mix_as_of', count(*) FROM $plan_mix_as_of
UNION ALL SELECT 'annual_upgrades', count(*) FROM $annual_upgrades
UNION ALL SELECT 'avg_days_to_annual', count(*) FROM $avg_days_to_annual
UNION ALL SELECT 'days_to_annual_histogram', count(*) FROM $days_to_annual_histogram
UNION ALL SELECT 'plan_downgrades', count(*) FROM $plan_downgrades
UNION ALL SELECT 'payment_schedule', count(*) FROM $payment_schedule
