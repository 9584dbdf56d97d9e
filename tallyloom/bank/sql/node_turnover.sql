WITH routed AS (
    SELECT *, CASE WHEN txn_type = 'deposit' THEN txn_amount
                   WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount END AS moved
    FROM $transactions_asof_node WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
)
SELECT region_id, node_id, date_trunc('month', txn_date)::DATE AS month_start,
       count(*) AS txn_count, count(*) FILTER (NOT covered) AS uncovered_count,
       coalesce(sum(moved) FILTER (moved > 0), 0)::BIGINT AS money_in,
       coalesce(-sum(moved) FILTER (moved < 0), 0)::BIGINT AS money_out
FROM routed GROUP BY ALL
