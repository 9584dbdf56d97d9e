"""Restaurant queries that run with default parameters on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.retail import (
    baskets,
    demand,
    estimates,
    loyalty,
    membership,
    profiles,
    purchases,
    recommendations,
    segments,
)
from tallyloom.sources.tables import Tables
from tallyloom.sources.views import register_temp_view


def ranked_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``ordered_sales`` temp view: each sale with the customer's visit number."""
    tables = Tables(spark, data_dir)
    return register_temp_view(
        "ordered_sales", purchases.ranked_sales(tables.sales, tables.menu)
    )


def ranked_products_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``popular_dish`` temp view: products ranked by purchase count per customer."""
    tables = Tables(spark, data_dir)
    return register_temp_view(
        "popular_dish", purchases.ranked_products(tables.sales, tables.menu)
    )


def product_points_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``points`` temp view: loyalty points per unit of each product."""
    return register_temp_view(
        "points", loyalty.product_points(Tables(spark, data_dir).menu)
    )


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total spend per customer."""
    tables = Tables(spark, data_dir)
    return purchases.customer_spend(tables.sales, tables.menu)


def customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's sales rows with a non-null order date."""
    return purchases.customer_visits(Tables(spark, data_dir).sales)


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products each customer bought on their first order date."""
    tables = Tables(spark, data_dir)
    return purchases.first_purchases(tables.sales, tables.menu)


def top_products(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` product names by purchase count."""
    tables = Tables(spark, data_dir)
    return purchases.top_products(tables.sales, tables.menu, k)


def favorite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequently purchased products."""
    tables = Tables(spark, data_dir)
    return purchases.favorite_products(tables.sales, tables.menu)


def first_purchase_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first product each member bought after joining."""
    tables = Tables(spark, data_dir)
    return membership.first_purchase_after_joining(
        tables.members, tables.sales, tables.menu
    )


def last_purchase_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last product each member bought before joining."""
    tables = Tables(spark, data_dir)
    return membership.last_purchase_before_joining(
        tables.members, tables.sales, tables.menu
    )


def pre_membership_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's item count and total spend before joining."""
    tables = Tables(spark, data_dir)
    return membership.pre_membership_spend(tables.sales, tables.menu, tables.members)


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard loyalty points per customer."""
    sales = Tables(spark, data_dir).sales
    return loyalty.loyalty_points(sales, product_points_view(spark, data_dir))


def promo_points(
    spark: SparkSession, data_dir: str, cutoff: date = loyalty.PROMO_CUTOFF
) -> DataFrame:
    """Return each member's points through ``cutoff``, the promotion end date."""
    tables = Tables(spark, data_dir)
    return loyalty.promo_points(
        tables.sales, tables.menu, tables.members, cutoff=cutoff
    )


def member_points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily points ledger for each member."""
    tables = Tables(spark, data_dir)
    return loyalty.member_points_ledger(tables.sales, tables.menu, tables.members)


def membership_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare members' visits and spend in the 30 days before and after joining."""
    tables = Tables(spark, data_dir)
    return membership.membership_uplift(tables.sales, tables.menu, tables.members)


def retail_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per customer: membership, visits, spend, points and favourite product."""
    tables = Tables(spark, data_dir)
    return profiles.customer_profiles(tables.sales, tables.menu, tables.members)


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling product names per month."""
    tables = Tables(spark, data_dir)
    return purchases.monthly_top_products(tables.sales, tables.menu)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in baskets, with their lift."""
    return baskets.products_bought_together(Tables(spark, data_dir).sales)


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 7-day and 30-day distinct buyer counts for each day."""
    return estimates.rolling_buyers(Tables(spark, data_dir).sales)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers and products that account for at least 0.5% of all sales rows."""
    return estimates.heavy_hitters(Tables(spark, data_dir).sales)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    tables = Tables(spark, data_dir)
    return segments.customer_segments(tables.sales, tables.menu)


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = recommendations.HISTORY_END
) -> DataFrame:
    """Recommend the top five products that each customer has not yet purchased."""
    tables = Tables(spark, data_dir)
    return recommendations.product_recommendations(tables.sales, tables.menu, as_of)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = demand.HISTORY_END
) -> DataFrame:
    """Forecast daily unit demand per product for the next four weeks."""
    tables = Tables(spark, data_dir)
    return demand.product_demand_forecast(tables.sales, tables.menu, as_of)
