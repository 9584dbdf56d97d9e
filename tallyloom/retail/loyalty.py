"""Loyalty points."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import MONEY, money_sum
from tallyloom.operators.joins import broadcast_lookup


@dataclass(frozen=True)
class LoyaltyScheme:
    """Points accrual rules: ``rate`` per unit of price, times ``multiplier`` for a bonus.

    Standard points match bonus products by id. The member promotion matches them by name, and also
    applies the bonus to all products for ``promo_days`` from the join date. Bonuses do not stack.
    """

    rate: int = 10
    multiplier: int = 2
    bonus_ids: tuple[int, ...] = (1,)
    bonus_names: tuple[str, ...] = ("sushi",)
    promo_days: int = 7

    def rate_for(self, is_bonus: Column) -> Column:
        return F.when(is_bonus, self.rate * self.multiplier).otherwise(self.rate)

    def standard_points(self) -> Column:
        """Return the points per item for a menu row, outside the promotion."""
        return F.col("price") * self.rate_for(F.col("product_id").isin(*self.bonus_ids))

    def member_points(self) -> list[Column]:
        """Return a member's points per item: ``usual``, and ``promoted`` for the promo period."""
        regular_rate = self.rate_for(F.col("product_name").isin(*self.bonus_names))
        rates = {"usual": regular_rate, "promoted": self.rate_for(F.lit(True))}
        return [(F.col("price") * rate).alias(name) for name, rate in rates.items()]

    def earned(self) -> Column:
        """Select the ``member_points`` column that applies on the row's ``order_date``."""
        in_promotion = F.datediff("order_date", "join_date").between(
            0, self.promo_days - 1
        )
        return F.when(in_promotion, F.col("promoted")).otherwise(F.col("usual"))


STANDARD_SCHEME = LoyaltyScheme()
PROMO_CUTOFF = date(2021, 1, 31)


def product_points(
    menu: DataFrame, scheme: LoyaltyScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return the standard ``points`` per item for each product."""
    return menu.select(
        "product_id", scheme.standard_points().cast(MONEY).alias("points")
    )


def loyalty_points(sales: DataFrame, points_lookup: DataFrame) -> DataFrame:
    """Sum ``product_points`` per customer, regardless of membership; null if none were earned."""
    return (
        sales.join(broadcast_lookup(points_lookup), "product_id", "left")
        .groupBy("customer_id")
        .agg(money_sum("points").alias("points"))
    )


def member_visit_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: LoyaltyScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Return priced ``items`` and ``points`` for each day a member bought a menu product.

    Sales are pre-aggregated by day before the join to members, so even a hot customer key
    contributes at most one row per day. ``points`` is null on days with no priced items.
    """
    points_lookup = menu.select("product_id", *scheme.member_points())
    return (
        sales.filter(F.col("order_date").isNotNull())
        .join(broadcast_lookup(points_lookup), "product_id")
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("usual").alias("items"),
            money_sum("usual").alias("usual"),
            money_sum("promoted").alias("promoted"),
        )
        .join(members, "customer_id")
        .select("customer_id", "order_date", "items", scheme.earned().alias("points"))
    )


def promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: LoyaltyScheme = STANDARD_SCHEME,
    cutoff: date = PROMO_CUTOFF,
) -> DataFrame:
    """Sum each member's promotion ``points`` through ``cutoff``, including pre-membership sales."""
    return (
        member_visit_points(
            sales.filter(F.col("order_date") <= cutoff), menu, members, scheme
        )
        .groupBy("customer_id")
        .agg(money_sum("points").alias("points"))
    )


def member_points_ledger(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: LoyaltyScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Return each member's daily promotion ``points`` and running balance."""
    running_window = Window.partitionBy("customer_id").orderBy("order_date")
    priced_menu = menu.filter(F.col("price").isNotNull())
    return member_visit_points(sales, priced_menu, members, scheme).select(
        "customer_id",
        "order_date",
        "points",
        money_sum("points").over(running_window).alias("points_balance"),
    )
