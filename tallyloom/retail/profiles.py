"""Customer profiles with one summary row per restaurant customer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.day_masks import day_mask, day_block_index
from tallyloom.functions.numbers import money_sum
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.operators.skew import key_by
from tallyloom.retail.loyalty import STANDARD_SCHEME, LoyaltyScheme


def customer_profiles(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: LoyaltyScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Return each customer's membership, visit days, spend, standard points and favourite product.

    Members with no purchases are included. Sales with a null customer id are excluded.
    """
    build_profiles = partial(_build_profiles, menu=menu, scheme=scheme)
    return key_by(sales, "customer_id").summarise(build_profiles, members)


def _build_profiles(
    sales: DataFrame, members: DataFrame, menu: DataFrame, scheme: LoyaltyScheme
) -> DataFrame:
    product_lookup = menu.select(
        "product_id", "price", scheme.standard_points().alias("points")
    )
    member_flags = members.select("customer_id", F.lit(True).alias("is_member"))
    return (
        _pre_aggregate_sales(sales.filter(F.col("customer_id").isNotNull()))
        .join(broadcast_lookup(product_lookup), "product_id", "left")
        .groupBy("customer_id")
        .agg(*_visit_agg_exprs(), *_purchase_agg_exprs())
        .join(member_flags, "customer_id", "full")
        .fillna(0, ["visit_days", "total_items", "total_spent", "points"])
        .select(
            "customer_id",
            F.col("is_member").isNotNull().alias("is_member"),
            "visit_days",
            "first_date",
            "last_date",
            "total_items",
            "total_spent",
            "points",
            "favorite_product_id",
        )
    )


def _pre_aggregate_sales(sales: DataFrame) -> DataFrame:
    """Aggregate each customer's sales to ``items`` per product and a ``days`` mask per day block.

    Each sale is exploded into two rows, one without its date and one without its product. Grouping
    sets are equivalent, but Spark shuffles for them even if sales are partitioned by customer.
    """
    by_product = F.col("by_product")
    return (
        sales.withColumn("by_product", F.explode(F.lit([True, False])))
        .select(
            "customer_id",
            F.when(by_product, F.col("product_id")).alias("product_id"),
            F.when(~by_product, F.col("order_date")).alias("order_date"),
        )
        .groupBy("customer_id", "product_id", day_block_index("order_date"))
        .agg(
            F.count("product_id").alias("items"),
            day_mask("order_date").alias("days"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )


def _visit_agg_exprs() -> list[Column]:
    return [
        F.sum(F.bit_count("days")).alias("visit_days"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def _purchase_agg_exprs() -> list[Column]:
    item_count = F.col("items")
    # A null product id has an item count of 0, so it is selected only if there is no other product.
    favorite_id = F.min(F.struct(-item_count, "product_id"))["product_id"]
    return [
        F.sum(item_count).alias("total_items"),
        money_sum(item_count * F.col("price")).alias("total_spent"),
        money_sum(item_count * F.col("points")).alias("points"),
        favorite_id.alias("favorite_product_id"),
    ]
