"""Purchase metrics: customer spend, visit frequency, revenue and product rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_start
from tallyloom.functions.numbers import money_sum, money_total
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.operators.skew import annotate_by_key
from tallyloom.retail.products import with_name_id, with_price, with_product_name


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's ``total_spent`` at list prices; null if they have no priced sales."""
    by_customer = with_price(sales, menu).groupBy("customer_id")
    return by_customer.agg(money_sum("price").alias("total_spent"))


def customer_visits(sales: DataFrame, distinct: bool = False) -> DataFrame:
    """Count each customer's dated sales as ``visit_count``, or unique dates if ``distinct``."""
    count_fn = F.count_distinct if distinct else F.count
    return sales.groupBy("customer_id").agg(count_fn("order_date").alias("visit_count"))


def daily_revenue(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the ``revenue`` at list prices for each day with sales."""
    return (
        with_price(sales.filter(F.col("order_date").isNotNull()), menu)
        .groupBy("order_date")
        .agg(money_total("price").alias("revenue"))
    )


def ranked_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return every sale with its product name and dense ``rank`` by order date per customer.

    Sales with a null date tie for the last rank.
    """
    visit_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_last("order_date")
    )

    def add_visit_rank(df: DataFrame) -> DataFrame:
        return df.withColumn("rank", F.dense_rank().over(visit_window).cast("long"))

    ranked = annotate_by_key(sales, "customer_id", ["order_date"], add_visit_rank)
    enriched = with_product_name(ranked, menu)
    return enriched.select("customer_id", "order_date", "product_name", "rank")


def first_purchases(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the distinct product names each customer bought on their first order date.

    Matches rank 1 of ``ranked_sales``. If a customer has only undated sales, all count as first.
    """
    by_name = with_name_id(sales, menu).groupBy("customer_id", "name_id")
    first_dates = by_name.agg(F.min("order_date").alias("first_date"))
    first_dates = first_dates.withColumn("keep", is_first_purchase())
    enriched = with_product_name(first_dates.filter("keep"), menu, "name_id")
    return enriched.select("customer_id", "product_name")


def is_first_purchase() -> Column:
    """Flag each customer's earliest ``first_date``, given one row per customer and product name."""
    earliest_date = F.min("first_date").over(Window.partitionBy("customer_id"))
    return F.col("first_date").eqNullSafe(earliest_date)


def is_favorite_product() -> Column:
    """Flag each customer's highest ``item_freq``, given one row per customer and product name."""
    return F.col("item_freq") == F.max("item_freq").over(
        Window.partitionBy("customer_id")
    )


def _count_items_by_name(sales: DataFrame, menu: DataFrame) -> DataFrame:
    by_name = with_name_id(sales, menu).groupBy("customer_id", "name_id")
    return by_name.agg(F.count("product_id").alias("item_freq"))


def ranked_products(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Count each customer's purchases by product name and dense-rank them in descending order.

    Unknown and unnamed products are grouped under a null name. Sales with a null product id produce
    a row for that group but do not add to its ``item_freq``.
    """
    frequency_window = Window.partitionBy("customer_id").orderBy(F.desc("item_freq"))
    rank = F.dense_rank().over(frequency_window).cast("long")
    enriched = with_product_name(
        _count_items_by_name(sales, menu).withColumn("rank", rank), menu, "name_id"
    )
    return enriched.select("customer_id", "product_name", "item_freq", "rank")


def favorite_products(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's top product names, including ties (rank 1 of ``ranked_products``)."""
    counts = _count_items_by_name(sales, menu).withColumn(
        "is_favorite", is_favorite_product()
    )
    enriched = with_product_name(counts.filter("is_favorite"), menu, "name_id")
    return enriched.select("customer_id", "product_name", "item_freq")


def top_products(sales: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` most purchased product names. Ties sort by name ascending, nulls last."""
    product_counts = sales.groupBy("product_id").agg(
        F.count("product_id").alias("items")
    )
    return (
        with_product_name(product_counts, menu)
        .groupBy("product_name")
        .agg(F.sum("items").alias("purchase_feq"))
        .select("purchase_feq", "product_name")
        .orderBy(F.desc("purchase_feq"), F.asc_nulls_last("product_name"))
        .limit(k)
    )


def monthly_top_products(sales: DataFrame, menu: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's ``k`` best-selling product names, including ties.

    Each row includes revenue and the percentage of the month's items, excluding unnamed products.
    """
    month_window = Window.partitionBy("month_start")
    return (
        sales.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month_start"), "product_id")
        .count()
        .join(
            broadcast_lookup(menu.filter(F.col("product_name").isNotNull())),
            "product_id",
        )
        .groupBy("month_start", "product_name")
        .agg(
            F.sum("count").alias("item_count"),
            money_total(F.col("count") * F.col("price")).alias("revenue"),
        )
        .select(
            "month_start",
            "product_name",
            F.rank()
            .over(month_window.orderBy(F.desc("item_count")))
            .cast("long")
            .alias("rank"),
            "item_count",
            "revenue",
            (F.col("item_count") * 100 / F.sum("item_count").over(month_window)).alias(
                "percentage"
            ),
        )
        .filter(F.col("rank") <= k)
    )
