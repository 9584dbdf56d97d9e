"""Drill-down queries for restaurant sales, visits and members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import days_between, month_name, month_start
from tallyloom.functions.nulls import all_not_null
from tallyloom.functions.numbers import (
    CENT,
    MONEY,
    money_sum,
    percent,
    rounded_quotient,
)
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.retail import purchases
from tallyloom.retail.loyalty import PROMO_CUTOFF, STANDARD_SCHEME
from tallyloom.retail.products import with_price
from tallyloom.retail.queries import product_points_view
from tallyloom.sources.tables import Tables


def _distinct_visit_days(sales: DataFrame) -> DataFrame:
    visit_key = ("customer_id", "order_date")
    return sales.filter(all_not_null(*visit_key)).select(*visit_key).distinct()


def sales_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales row count and the non-null count of each column."""
    sales = Tables(spark, data_dir).sales
    non_null_counts = (
        F.count(column).alias(f"with_{column}") for column in sales.columns
    )
    return sales.agg(F.count("*").alias("sale_rows"), *non_null_counts)


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows per day and product."""
    sales = Tables(spark, data_dir).sales
    return sales.groupBy("order_date", "product_id").agg(F.count("*").alias("items"))


def weekly_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows per week, with weeks starting on Monday."""
    week_start = F.trunc("order_date", "week").alias("week_start")
    return (
        Tables(spark, data_dir)
        .sales.groupBy(week_start)
        .agg(F.count("*").alias("items"))
    )


def seasonal_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows per month name across all years."""
    by_month = Tables(spark, data_dir).sales.groupBy(
        F.month("order_date").alias("month")
    )
    return by_month.agg(F.count("*").alias("items")).withColumn(
        "month", month_name(F.col("month"))
    )


def strong_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose revenue exceeds their month's average per trading day."""
    tables = Tables(spark, data_dir)
    daily_revenue = purchases.daily_revenue(tables.sales, tables.menu)
    daily_revenue = daily_revenue.withColumn("month_start", month_start("order_date"))
    monthly_totals = daily_revenue.groupBy("month_start").agg(
        F.sum("revenue").alias("month_revenue"), F.count("*").alias("trading_days")
    )
    return (
        daily_revenue.join(monthly_totals, "month_start")
        .filter(F.col("revenue") * F.col("trading_days") > F.col("month_revenue"))
        .select("order_date", "revenue", "month_revenue", "trading_days")
    )


def monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct buyer count and the sales row count per month."""
    by_month = Tables(spark, data_dir).sales.groupBy(
        month_start("order_date").alias("month_start")
    )
    return by_month.agg(
        F.count_distinct("customer_id").alias("buyers"), F.count("*").alias("items")
    )


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct buyers per product as a count and a percentage of all customers."""
    sales = Tables(spark, data_dir).sales
    buyer_count = F.count_distinct("customer_id")
    per_product = sales.groupBy("product_id").agg(buyer_count.alias("buyers"))
    return per_product.withColumn(
        "reach", percent(F.col("buyers"), sales.agg(buyer_count).scalar(), 1)
    )


def weekday_product_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales row count for each weekday (Monday is 1)."""
    sales = Tables(spark, data_dir).sales
    rank_window = Window.partitionBy("weekday").orderBy(F.desc("items"))
    return (
        sales.groupBy(
            (F.weekday("order_date") + 1).cast("long").alias("weekday"), "product_id"
        )
        .agg(F.count("*").alias("items"))
        .withColumn("rank", F.dense_rank().over(rank_window).cast("long"))
    )


def points_issued_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard loyalty points issued per menu product, using the ``points`` view."""
    sales_counts = Tables(spark, data_dir).sales.groupBy("product_id").count()
    points_issued = (F.col("count") * F.col("points")).alias("points_issued")
    points = product_points_view(spark, data_dir)
    return sales_counts.join(broadcast_lookup(points), "product_id").select(
        "product_id", points_issued
    )


def customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort customers by total spend descending; those with no priced sales come last."""
    tables = Tables(spark, data_dir)
    spend = purchases.customer_spend(tables.sales, tables.menu)
    return spend.orderBy(
        F.desc_nulls_last("total_spent"), F.asc_nulls_last("customer_id")
    )


def average_item_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average list price of the items sold each day, rounded to cents."""
    tables = Tables(spark, data_dir)
    mean_cents = rounded_quotient(money_sum("price") * 100, F.count("price"))
    by_day = with_price(tables.sales, tables.menu).groupBy("order_date")
    return by_day.agg((mean_cents * CENT).cast(MONEY).alias("avg_price"))


def basket_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 95th percentile of items per visit for each month."""
    sales = Tables(spark, data_dir).sales.filter(
        all_not_null("customer_id", "order_date")
    )
    percentiles = F.percentile("items", [0.5, 0.95], F.col("count"))
    return (
        sales.groupBy("customer_id", "order_date")
        .agg(F.count("product_id").alias("items"))
        .groupBy(month_start("order_date").alias("month_start"), "items")
        .count()
        .groupBy("month_start")
        .agg(percentiles[0].alias("median"), percentiles[1].alias("percentile_95"))
    )


def repeat_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with more than one visit day, per month."""
    return (
        _distinct_visit_days(Tables(spark, data_dir).sales)
        .groupBy(month_start("order_date").alias("month_start"), "customer_id")
        .count()
        .filter(F.col("count") > 1)
        .groupBy("month_start")
        .agg(F.count("*").alias("repeat_visitors"))
    )


def next_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the customer's next visit date, or null if there is none."""
    date_window = Window.partitionBy("customer_id").orderBy("order_date")
    visits = _distinct_visit_days(Tables(spark, data_dir).sales)
    return visits.withColumn("next_date", F.lead("order_date").over(date_window))


def second_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each customer's second visit."""
    date_window = Window.partitionBy("customer_id").orderBy("order_date")
    visits = _distinct_visit_days(Tables(spark, data_dir).sales).withColumn(
        "visit", F.rank().over(date_window)
    )
    return visits.filter(F.col("visit") == 2).drop("visit")


def promotion_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members with the inclusive end date of their promotion."""
    promo_end = F.date_add("join_date", STANDARD_SCHEME.promo_days - 1)
    return Tables(spark, data_dir).members.withColumn("promo_end", promo_end)


def membership_lengths(
    spark: SparkSession, data_dir: str, as_of: str = PROMO_CUTOFF.isoformat()
) -> DataFrame:
    """Return each member's tenure in days on ``as_of``, an ISO date string."""
    members = Tables(spark, data_dir).members
    as_of_date = F.lit(as_of).cast("date")
    enrolled_members = members.filter(F.col("join_date") <= as_of_date)
    return enrolled_members.withColumns(
        {"as_of": as_of_date, "member_days": days_between("join_date", as_of_date)}
    )


def promotion_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that members made during their promotion period."""
    promos = promotion_weeks(spark, data_dir)
    visits = _distinct_visit_days(Tables(spark, data_dir).sales)
    in_promo_period = visits.order_date.between(promos.join_date, promos.promo_end)
    joined = visits.join(
        promos, (visits.customer_id == promos.customer_id) & in_promo_period
    )
    return joined.select(visits.customer_id, "join_date", "order_date")


def visits_since_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's visit days after their join date, returning 0 if there are none."""
    tables = Tables(spark, data_dir)
    members = tables.members
    visits = _distinct_visit_days(tables.sales)
    join_condition = (members.customer_id == visits.customer_id) & (
        visits.order_date > members.join_date
    )
    joined = members.join(visits, join_condition, "left")
    return joined.groupBy(members.customer_id).agg(
        F.count("order_date").alias("visit_days")
    )


def member_share_of_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly percentage of visits made by customers who were members at the time."""
    tables = Tables(spark, data_dir)
    member_visit_count = F.count_if(F.col("order_date") >= F.col("join_date"))
    return (
        _distinct_visit_days(tables.sales)
        .join(tables.members, "customer_id", "left")
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(percent(member_visit_count, F.count("*"), 1).alias("member_share"))
    )


def member_revenue_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from members per product name, including sales before their join date."""
    tables = Tables(spark, data_dir)
    return (
        tables.sales.groupBy("customer_id", "product_id")
        .count()
        .join(tables.members, "customer_id")
        .join(broadcast_lookup(tables.menu), "product_id")
        .groupBy("product_name")
        .agg(F.sum(F.col("count") * F.col("price")).alias("revenue"))
    )
