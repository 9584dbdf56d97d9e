SELECT customer_id, region_name, node_id, start_date
FROM $flagged_allocations JOIN regions USING (region_id) WHERE is_open
