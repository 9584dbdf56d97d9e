WITH checked AS (
    SELECT 'menu_sales' AS table_name,
           [customer_id::TEXT, order_date::TEXT, product_id::TEXT] AS fields,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM menu) AS is_unknown,
           false AS is_reversed
    FROM menu_sales
    UNION ALL
    SELECT 'subscriptions', [customer_id::TEXT, plan_id::TEXT, start_date::TEXT],
           plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM subscription_plans), false
    FROM subscriptions
    UNION ALL
    SELECT 'customer_nodes',
           [customer_id::TEXT, region_id::TEXT, node_id::TEXT, start_date::TEXT, end_date::TEXT],
           region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions),
           end_date < start_date
    FROM customer_nodes
    UNION ALL
    SELECT 'customer_transactions', [customer_id::TEXT, txn_date::TEXT, txn_type, txn_amount::TEXT],
           txn_type NOT IN ('deposit', 'purchase', 'withdrawal'), false
    FROM customer_transactions
), names AS (
    SELECT unnest(['menu_sales', 'subscriptions', 'customer_nodes', 'customer_transactions'])
               AS table_name
), counts AS (
    SELECT table_name, count(fields) AS total_rows,
           count(*) FILTER (list_count(fields) < len(fields)) AS null_field,
           count(fields) - count(DISTINCT fields) AS repeated_row,
           count(*) FILTER (is_unknown) AS unknown_code,
           if(table_name = 'customer_nodes', count(*) FILTER (is_reversed), NULL)
               AS ends_before_start
    FROM names LEFT JOIN checked USING (table_name) GROUP BY table_name
)
SELECT table_name, check_name, bad_rows, total_rows
FROM counts
UNPIVOT (bad_rows FOR check_name IN (null_field, repeated_row, unknown_code, ends_before_start))
