"""Live tables over the restaurant sales stream. Rows with a null order date are ignored."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.nulls import all_not_null
from tallyloom.functions.numbers import MONEY, money_sum, money_total
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.retail.loyalty import STANDARD_SCHEME, LoyaltyScheme
from tallyloom.retail.products import with_price
from tallyloom.sources.folders import Folder
from tallyloom.sources.sinks import UpsertTable
from tallyloom.streaming.live_table import LiveTable, store_updates
from tallyloom.streaming.partials import partial_sums

_VISIT_KEYS = ["customer_id", "order_date"]


def member_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    folder: Folder,
    scheme: LoyaltyScheme = STANDARD_SCHEME,
) -> LiveTable:
    """Maintain each member's count of priced items, promotion points and latest order date."""
    schema = "customer_id bigint, item_count bigint, points decimal(38,2), last_order_date date"
    table = UpsertTable(folder / "points", schema, ["customer_id"])
    product_points = menu.filter(F.col("price").isNotNull()).select(
        "product_id", *scheme.member_points()
    )
    point_cols = {name: F.col(name).cast(MONEY) for name in product_points.columns[1:]}
    items = sales.filter(all_not_null(*_VISIT_KEYS)).join(
        broadcast_lookup(product_points), "product_id"
    )
    member_totals = (
        partial_sums(items.withColumns(point_cols), _VISIT_KEYS, list(point_cols))
        .join(members, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.sum("rows").alias("item_count"),
            money_sum(scheme.earned()).alias("points"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return LiveTable(folder, member_totals, partial(store_updates, table), table.read)


def daily_sales(sales: DataFrame, menu: DataFrame, folder: Folder) -> LiveTable:
    """Maintain daily item counts, exact distinct visitor counts and revenue.

    Late-arriving sales update the row for their order date.
    """
    schema = "order_date date, item_count bigint, visitor_count bigint, revenue decimal(38,2)"
    table = UpsertTable(folder / "days", schema, ["order_date"])
    distinct_visits = (
        partial_sums(sales.filter(all_not_null(*_VISIT_KEYS)), _VISIT_KEYS)
        .select(*_VISIT_KEYS)
        .distinct()
    )
    daily_totals = (
        with_price(
            sales.filter(F.col("order_date").isNotNull()).drop("customer_id"), menu
        )
        .unionByName(distinct_visits, allowMissingColumns=True)
        .groupBy("order_date")
        .agg(
            F.count("product_id").alias("item_count"),
            F.count("customer_id").alias("visitor_count"),
            money_total("price").alias("revenue"),
        )
    )
    return LiveTable(folder, daily_totals, partial(store_updates, table), table.read)
