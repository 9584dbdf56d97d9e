"""Data quality checks to run on the fact tables before reporting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.bank.transactions import has_known_type
from tallyloom.functions.nulls import all_not_null
from tallyloom.functions.numbers import total
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.sources import schemas
from tallyloom.sources.tables import Tables


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``bad_rows`` and ``total_rows`` counts for each fact table and check.

    Every table is checked for nulls, duplicate rows (excluding the first occurrence) and codes
    missing from its lookup table. Node allocations are also checked for reversed date ranges.
    """
    tables = Tables(spark, data_dir)
    for table_name in (
        *schemas.FACT_TABLES,
        schemas.MENU,
        schemas.PLANS,
        schemas.REGIONS,
    ):
        tables.check_every_file(table_name)
    sales = _flag_unknown_codes(
        _deduplicate_with_counts(tables.sales), tables.menu, "product_id"
    )
    subscriptions = _flag_unknown_codes(
        _deduplicate_with_counts(tables.subscriptions), tables.plans, "plan_id"
    )
    allocations = _flag_unknown_codes(
        _deduplicate_with_counts(tables.nodes), tables.regions, "region_id"
    )
    txns = _deduplicate_with_counts(tables.transactions).withColumn(
        "is_unknown", ~has_known_type()
    )
    reports = (
        _run_quality_checks(schemas.SALES, sales),
        _run_quality_checks(schemas.SUBSCRIPTIONS, subscriptions),
        _run_quality_checks(
            schemas.NODES,
            allocations,
            ends_before_start=F.col("end_date") < F.col("start_date"),
        ),
        _run_quality_checks(schemas.TRANSACTIONS, txns),
    )
    return reduce(DataFrame.union, reports)


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def _flag_unknown_codes(rows: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    known_codes = lookup.select(join_key, F.lit(True).alias("is_known"))
    is_unknown = F.col(join_key).isNotNull() & F.col("is_known").isNull()
    return rows.join(broadcast_lookup(known_codes), join_key, "left").withColumn(
        "is_unknown", is_unknown
    )


def _run_quality_checks(
    table_name: str, rows: DataFrame, **extra_conditions: Column
) -> DataFrame:
    occurrences = F.col("copies")
    failure_conditions = {
        "null_field": ~all_not_null(*schemas.SCHEMAS[table_name].names),
        "unknown_code": F.col("is_unknown"),
        **extra_conditions,
    }
    counts = rows.agg(
        total(occurrences).alias("total_rows"),
        total(occurrences - 1).alias("repeated_row"),
        *(
            total(F.when(condition, occurrences)).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    results = counts.unpivot(
        "total_rows", ["repeated_row", *failure_conditions], "check_name", "bad_rows"
    )
    return results.select(
        F.lit(table_name).alias("table_name"), "check_name", "bad_rows", "total_rows"
    )
