SELECT region_id, node_id, avg(days) AS avg_days FROM $closed_allocation_lengths GROUP BY ALL
