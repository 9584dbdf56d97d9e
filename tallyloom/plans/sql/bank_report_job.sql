SELECT 'unique_nodes' AS result_name, count(*) AS row_count FROM $unique_nodes
UNION ALL SELECT 'nodes_per_region', count(*) FROM $nodes_per_region
UNION ALL SELECT 'customers_per_region', count(*) FROM $customers_per_region
UNION ALL SELECT 'avg_reallocation_days', count(*) FROM $avg_reallocation_days
UNION ALL SELECT 'reallocation_percentiles', count(*) FROM $reallocation_percentiles
UNION ALL SELECT 'transaction_summary', count(*) FROM $transaction_summary
UNION ALL SELECT 'avg_customer_deposits', count(*) FROM $avg_customer_deposits
UNION ALL SELECT 'monthly_active_customers', count(*) FROM $monthly_active_customers
UNION ALL SELECT 'closing_balances', count(*) FROM $closing_balances
