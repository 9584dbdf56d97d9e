"""Build the ten results of the standard restaurant report from three sales aggregations.

Running each query separately would scan and shuffle the sales every time. Instead, five results are
derived from a per-customer summary and four from a per-member summary. Both summaries keep the
number of sales rows per task roughly constant, regardless of total input size.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import money_sum
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.operators.skew import KeyedRows, key_by
from tallyloom.retail import purchases
from tallyloom.retail.loyalty import PROMO_CUTOFF, STANDARD_SCHEME, LoyaltyScheme
from tallyloom.retail.products import with_name_id, with_product_name
from tallyloom.sources.scratch import checkpoint_to_shared_dir

CUSTOMER_RESULTS = (
    "customer_spend",
    "customer_visits",
    "loyalty_points",
    "first_purchases",
    "favorite_products",
)
MEMBER_RESULTS = (
    "first_purchase_after_joining",
    "last_purchase_before_joining",
    "pre_membership_spend",
    "promo_points",
)
RESULTS = (*CUSTOMER_RESULTS, *MEMBER_RESULTS, "top_products")


def build_report_sections(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: LoyaltyScheme = STANDARD_SCHEME,
    cutoff: date = PROMO_CUTOFF,
) -> dict[tuple[str, ...], Callable[[], list[DataFrame]]]:
    """Map each group of result names to a function that computes them in one shared pass."""
    sales_by_customer = key_by(sales, "customer_id")
    return {
        CUSTOMER_RESULTS: partial(
            _build_customer_results, sales_by_customer, menu, scheme
        ),
        MEMBER_RESULTS: partial(
            _build_member_results, sales_by_customer, menu, members, scheme, cutoff
        ),
        ("top_products",): lambda: [purchases.top_products(sales, menu)],
    }


def _checkpoint_summaries(summaries: DataFrame) -> DataFrame:
    """Checkpoint the summaries, then coalesce them to avoid writing small output files."""
    num_partitions = int(
        summaries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return checkpoint_to_shared_dir(summaries).coalesce(num_partitions)


def _build_customer_results(
    sales: KeyedRows, menu: DataFrame, scheme: LoyaltyScheme
) -> list[DataFrame]:
    customers = _checkpoint_summaries(
        sales.summarise(partial(_aggregate_by_customer, menu=menu, scheme=scheme))
    )

    def explode_products(array_col: str) -> DataFrame:
        return with_product_name(
            customers.select("customer_id", F.inline(array_col)), menu, "name_id"
        )

    return [
        customers.select("customer_id", "total_spent"),
        customers.select("customer_id", "visit_count"),
        customers.select("customer_id", "points"),
        explode_products("first").select("customer_id", "product_name"),
        explode_products("favorite").select("customer_id", "product_name", "item_freq"),
    ]


def _aggregate_by_customer(
    sales: DataFrame, menu: DataFrame, scheme: LoyaltyScheme
) -> DataFrame:
    product_lookup = menu.select(
        "product_id", "price", scheme.standard_points().alias("points")
    )
    product_struct = F.struct("name_id", "item_freq")
    return (
        with_name_id(sales, menu)
        .join(broadcast_lookup(product_lookup), "product_id", "left")
        .groupBy("customer_id", "name_id")
        .agg(
            F.count("product_id").alias("item_freq"),
            F.count("order_date").alias("visit_count"),
            F.min("order_date").alias("first_date"),
            money_sum("price").alias("total_spent"),
            money_sum("points").alias("points"),
        )
        .withColumn("first", F.when(purchases.is_first_purchase(), product_struct))
        .withColumn("favorite", F.when(purchases.is_favorite_product(), product_struct))
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("total_spent", "visit_count", "points")
            ),
            *(F.collect_list(column).alias(column) for column in ("first", "favorite")),
        )
    )


def _build_member_results(
    sales: KeyedRows,
    menu: DataFrame,
    members: DataFrame,
    scheme: LoyaltyScheme,
    cutoff: date,
) -> list[DataFrame]:
    aggregate_members = partial(
        _aggregate_by_member, menu=menu, scheme=scheme, cutoff=cutoff
    )
    summaries = _checkpoint_summaries(sales.summarise(aggregate_members, members))
    pre_membership_buyers = summaries.filter(F.col("total_items").isNotNull())
    return [
        with_product_name(summaries, menu, "after").select(
            "customer_id", "product_name"
        ),
        with_product_name(summaries, menu, "before").select(
            "customer_id", "product_name"
        ),
        pre_membership_buyers.select("customer_id", "total_items", "total_amount"),
        summaries.filter("earns").select("customer_id", "points"),
    ]


def _aggregate_by_member(
    sales: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    scheme: LoyaltyScheme,
    cutoff: date,
) -> DataFrame:
    on_menu = F.lit(True).alias("on_menu")
    product_lookup = menu.select(
        "product_id", "price", on_menu, *scheme.member_points()
    )
    daily_sales = (
        sales.filter(F.col("order_date").isNotNull())
        .join(broadcast_lookup(product_lookup), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(
            F.min("product_id").alias("product_id"),
            F.count("product_id").alias("items"),
            F.bool_or("on_menu").alias("on_menu"),
            *(
                money_sum(column).alias(column)
                for column in ("price", "usual", "promoted")
            ),
        )
    )
    days_since_join = F.datediff("order_date", "join_date")
    earns_points = F.col("on_menu") & (F.col("order_date") <= cutoff)

    def get_nearest_product(day_offset: Column) -> Column:
        return F.min_by("product_id", F.when(day_offset > 0, day_offset))

    return (
        members.join(daily_sales, "customer_id", "left")
        .groupBy("customer_id")
        .agg(
            get_nearest_product(days_since_join).alias("after"),
            get_nearest_product(-days_since_join).alias("before"),
            F.sum(F.when(days_since_join < 0, F.col("items"))).alias("total_items"),
            money_sum(F.when(days_since_join < 0, F.col("price"))).alias(
                "total_amount"
            ),
            F.bool_or(earns_points).alias("earns"),
            money_sum(F.when(earns_points, scheme.earned())).alias("points"),
        )
    )
