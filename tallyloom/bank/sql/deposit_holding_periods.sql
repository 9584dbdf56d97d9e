-- Each day holds a range of unit numbers; what no day holds gets an endless range without a date.
WITH lines AS (FROM $account_statements), days AS (
    SELECT customer_id, signed_amount > 0 AS is_in, txn_date, sum(abs(signed_amount)) AS units
    FROM lines GROUP BY ALL
    UNION ALL
    SELECT DISTINCT customer_id, unnest([true, false]), NULL, 1e30::HUGEINT FROM lines
), ranges AS (
    SELECT *, sum(units) OVER (PARTITION BY customer_id, is_in ORDER BY txn_date NULLS LAST) AS top
    FROM days
), matched AS (
    SELECT customer_id, came.txn_date AS in_date, went.txn_date AS out_date,
           least(came.top, went.top) - greatest(came.top - came.units, went.top - went.units)
               AS shared
    FROM (FROM ranges WHERE is_in) came JOIN (FROM ranges WHERE NOT is_in) went USING (customer_id)
)
SELECT customer_id, in_date, out_date, shared::BIGINT AS amount, out_date - in_date AS days_held
FROM matched WHERE shared > 0 AND coalesce(in_date, out_date) IS NOT NULL
