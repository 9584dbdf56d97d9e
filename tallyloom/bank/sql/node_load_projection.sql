WITH RECURSIVE moves AS (
    SELECT [region_id, node_id] AS node,
           lead([region_id, node_id]) OVER (PARTITION BY customer_id ORDER BY position) AS target
    FROM $ordered_stays
), shares AS (
    SELECT node, target, count(*) / sum(count(*)) OVER (PARTITION BY node) AS share
    FROM moves WHERE target IS NOT NULL GROUP BY node, target
    UNION ALL
    SELECT node, node, if(count(target) = 0, 1, 0) FROM moves GROUP BY node
), loads AS (
    SELECT 0 AS step, node, (count(*) - count(target))::DOUBLE AS customers FROM moves GROUP BY node
    UNION ALL
    SELECT step + 1, target, sum(customers * share)
    FROM loads JOIN shares USING (node) WHERE step < 20 GROUP BY ALL
)
SELECT node[1] AS region_id, node[2] AS node_id,
       arg_min(customers, step)::BIGINT AS current_customers,
       arg_max(customers, step) AS projected_customers
FROM loads GROUP BY node
