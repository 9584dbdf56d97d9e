WITH stays AS (FROM customer_nodes WHERE COLUMNS(*) IS NOT NULL)
SELECT txn.*, region_id, node_id, coalesce(txn_date < end_date, false) AS covered
FROM customer_transactions txn LEFT JOIN LATERAL (
    SELECT region_id, node_id, end_date FROM stays
    WHERE stays.customer_id = txn.customer_id AND start_date <= txn_date
    ORDER BY start_date DESC, end_date DESC, region_id, node_id LIMIT 1
) ON true
