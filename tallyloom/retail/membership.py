"""Purchases before and after a customer joins the loyalty scheme.

Sales on the join date or with a null date count as neither before nor after joining. Sales are
pre-aggregated by customer and day before the join to members, which limits skew from hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_start
from tallyloom.functions.numbers import money_sum, money_total
from tallyloom.operators.asof import nearest_value
from tallyloom.retail.products import with_price, with_product_name


def aggregate_visits(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Count ``items`` with a non-null product id and sum their ``amount`` per customer and day."""
    return (
        with_price(sales, menu)
        .groupBy("customer_id", "order_date")
        .agg(F.count("product_id").alias("items"), money_sum("price").alias("amount"))
    )


def first_purchase_after_joining(
    members: DataFrame, sales: DataFrame, menu: DataFrame
) -> DataFrame:
    """Return each member's first product after joining, or null. Ties go to the lowest id."""
    return _get_purchase_nearest_join_date(members, sales, menu, after=True)


def last_purchase_before_joining(
    members: DataFrame, sales: DataFrame, menu: DataFrame
) -> DataFrame:
    """Return each member's last product before joining, or null. Ties go to the lowest id."""
    return _get_purchase_nearest_join_date(members, sales, menu, after=False)


def _get_purchase_nearest_join_date(
    members: DataFrame, sales: DataFrame, menu: DataFrame, after: bool
) -> DataFrame:
    nearest_purchases = nearest_value(
        members,
        sales,
        key="customer_id",
        anchor_day="join_date",
        event_day="order_date",
        value="product_id",
        after=after,
    )
    return with_product_name(nearest_purchases, menu).select(
        "customer_id", "product_name"
    )


def pre_membership_spend(
    sales: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return total items and spend before joining, omitting members with no prior purchases."""
    return (
        aggregate_visits(sales, menu)
        .join(members, "customer_id")
        .filter(F.col("order_date") < F.col("join_date"))
        .groupBy("customer_id")
        .agg(
            F.sum("items").alias("total_items"),
            money_sum("amount").alias("total_amount"),
        )
    )


def membership_uplift(
    sales: DataFrame, menu: DataFrame, members: DataFrame, days: int = 30
) -> DataFrame:
    """Compare visit days and spend in the ``days`` before and after joining, by join month."""
    day_offset = F.datediff("order_date", "join_date")
    visits_in_window = (
        aggregate_visits(sales, menu)
        .join(members, "customer_id")
        .filter(F.abs(day_offset) <= days)
    )
    # Add one row per member with a null order date, so that every member is counted once.
    return (
        members.filter(F.col("join_date").isNotNull())
        .unionByName(visits_in_window, allowMissingColumns=True)
        .groupBy(month_start("join_date").alias("join_month"))
        .agg(
            F.count_if(day_offset.isNull()).alias("member_count"),
            F.count_if(day_offset < 0).alias("visit_days_before"),
            F.count_if(day_offset > 0).alias("visit_days_after"),
            money_total(F.when(day_offset < 0, F.col("amount"))).alias("spend_before"),
            money_total(F.when(day_offset > 0, F.col("amount"))).alias("spend_after"),
        )
    )
