WITH days AS (
    SELECT order_date, (100 * sum(price))::HUGEINT AS cents, count(price) AS items
    FROM $priced_sales GROUP BY ALL
)
SELECT order_date,
       (sign(cents) * ((2 * abs(cents) + items) // nullif(2 * items, 0)))::DECIMAL(36, 0) * 0.01
           AS avg_price
FROM days
