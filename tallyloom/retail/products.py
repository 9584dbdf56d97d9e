"""Menu lookups that enrich sales. Rows with a null or unmatched product id are preserved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import broadcast_lookup


def with_price(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Add the list ``price`` of each row's product."""
    return sales.join(
        broadcast_lookup(menu.select("product_id", "price")), "product_id", "left"
    )


def with_product_name(
    df: DataFrame, menu: DataFrame, id_col: str = "product_id"
) -> DataFrame:
    """Add the ``product_name`` for the product id in ``id_col``."""
    name_lookup = menu.select(F.col("product_id").alias(id_col), "product_name")
    return df.join(broadcast_lookup(name_lookup), id_col, "left")


def with_name_id(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Add ``name_id``, the lowest id among products with the same name; null if unnamed.

    Grouping by ``name_id`` is equivalent to grouping by name but avoids shuffling the strings.
    """
    name_window = Window.partitionBy("product_name")
    name_ids = menu.filter(F.col("product_name").isNotNull()).select(
        "product_id", F.min("product_id").over(name_window).alias("name_id")
    )
    return sales.join(broadcast_lookup(name_ids), "product_id", "left")
