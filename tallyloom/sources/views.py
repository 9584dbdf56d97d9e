"""Temporary views that expose results to downstream SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace the temporary view ``name`` and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
