"""Output tables for the restaurant chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.outputs import reserve_output_dir, create_table
from tallyloom.retail import purchases
from tallyloom.sources import schemas
from tallyloom.sources.tables import Tables


def daily_revenue_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the table ``daily_revenue`` from the sales and read it back."""
    tables = Tables(spark, data_dir)
    table_name = "daily_revenue"
    output = reserve_output_dir(
        tables, output_dir, table_name, schemas.SALES, schemas.MENU
    )
    return create_table(
        output, table_name, purchases.daily_revenue(tables.sales, tables.menu)
    )
