"""Market basket analysis of products purchased in the same visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.day_masks import day_mask, day_block_index
from tallyloom.functions.nulls import all_not_null
from tallyloom.operators.joins import join_null_safe
from tallyloom.sources.scratch import checkpoint_to_shared_dir

SMALL_BASKET_THRESHOLD = 16


def products_bought_together(
    sales: DataFrame, small_basket_threshold: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Return the number of baskets containing each product pair, and the pair's ``lift``.

    A basket is the set of products one customer bought on one day, so its size is bounded by the
    number of distinct products. Sales with a null field are ignored.

    Pairs are enumerated only for baskets of up to ``small_basket_threshold`` products, which keeps
    that work linear in the number of sales. Larger baskets are counted by intersecting day
    bitmasks, which is also exact.
    """
    baskets = (
        sales.filter(all_not_null("customer_id", "order_date", "product_id"))
        .groupBy("customer_id", "order_date")
        .agg(F.collect_set("product_id").alias("products"))
        .withColumn("is_small", F.size("products") <= small_basket_threshold)
    )
    counts = checkpoint_to_shared_dir(
        _count_pairs_directly(baskets)
        .unionByName(_count_pairs_by_bitmask(baskets.filter(~F.col("is_small"))))
        .groupBy("product_a", "product_b")
        .agg(F.sum("basket_count").alias("basket_count"))
    )
    product_a = F.col("product_a")
    product_b = F.col("product_b")
    total_baskets = counts.filter(product_a.isNull()).select("basket_count").scalar()
    product_counts = counts.filter(product_a == product_b).select(
        product_a, "basket_count"
    )
    pair_count = F.col("basket_count").cast("double")
    lift = pair_count * total_baskets / F.col("baskets_a") / F.col("baskets_b")
    return (
        counts.filter(product_a < product_b)
        .join(product_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(product_counts.toDF("product_b", "baskets_b"), "product_b")
        .select(product_a, product_b, "basket_count", lift.alias("lift"))
    )


def _count_pairs_directly(baskets: DataFrame) -> DataFrame:
    """Emit pairs for small baskets and, in the same pass, rows for the totals over all baskets.

    Product totals are encoded as self-pairs, and the overall basket total as a pair of nulls.
    """
    product_a = F.col("product_a")
    candidates = F.when(
        F.col("is_small") & product_a.isNotNull(), F.col("products")
    ).otherwise(F.array(product_a))
    return (
        baskets.withColumn(
            "product_a", F.explode(F.array_append("products", F.lit(None)))
        )
        .select(
            product_a,
            F.explode(candidates).alias("product_b"),
            F.lit(1).alias("basket_count"),
        )
        .filter(product_a.isNull() | (product_a <= F.col("product_b")))
    )


def _count_pairs_by_bitmask(baskets: DataFrame) -> DataFrame:
    """Count product pairs by intersecting their purchase-day bitmasks.

    A customer who buys the whole menu daily costs one comparison per pair per 64-day block.
    """
    masks = (
        baskets.withColumn("product", F.explode("products"))
        .groupBy("customer_id", day_block_index("order_date"), "product")
        .agg(day_mask("order_date"))
    )
    join_keys = ["customer_id", "span"]
    shared_days = F.bit_count(F.col("days_a").bitwiseAND(F.col("days_b")))
    left = masks.toDF(*join_keys, "product_a", "days_a")
    right = masks.toDF(*join_keys, "product_b", "days_b")
    # A regular join would push a null filter into the scan, so the basket shuffle would run twice.
    return (
        join_null_safe(left, right, join_keys)
        .filter((F.col("product_a") < F.col("product_b")) & (shared_days > 0))
        .select("product_a", "product_b", shared_days.alias("basket_count"))
    )
