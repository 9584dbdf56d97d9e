SELECT *, sum(revenue) OVER month AS month_revenue, count(*) OVER month AS trading_days
FROM $daily_revenue_table
WINDOW month AS (PARTITION BY date_trunc('month', order_date))
QUALIFY revenue * trading_days > month_revenue
