"""Helpers for building test input tables and comparing results with the reference SQL."""

from __future__ import annotations

import calendar
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.definitions import load_definition
from tallyloom.sources.schemas import SCHEMAS

day = date.fromisoformat


def add_one_month(start: date) -> date:
    year = start.year + start.month // 12
    month = start.month % 12 + 1
    return date(year, month, min(start.day, calendar.monthrange(year, month)[1]))


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an input table in Arrow, converting ISO strings to dates and prices to decimals."""
    schema = to_arrow_schema(SCHEMAS[table_name])

    def coerce_value(value: object, field: pa.Field) -> object:
        if isinstance(value, str) and pa.types.is_date(field.type):
            return day(value)
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        return value

    records = [dict(zip(schema.names, map(coerce_value, row, schema))) for row in rows]
    return pa.Table.from_pylist(records, schema)


def append_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence]
) -> Path:
    """Write ``rows`` to a new Parquet file in the table's directory and return its path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".incoming")
    return (table_dir / ".incoming").rename(
        table_dir / f"part-{part_number:03}.parquet"
    )


def corrupt_column(path: Path, column: str, values: pa.Array | None = None) -> None:
    """Rewrite an input file, replacing ``column`` with ``values`` or dropping it if none are given."""
    table = pq.read_table(path).drop_columns(column)
    table = table if values is None else table.append_column(column, values)
    pq.write_table(table, path, store_decimal_as_integer=True)


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Sequence]], files: int = 1
) -> str:
    """Write all eight tables, each split round-robin across ``files`` files. Omitted tables are empty."""
    for table_name in SCHEMAS:
        for part_number in range(files):
            append_input_file(
                data_dir, table_name, tables.get(table_name, [])[part_number::files]
            )
    return str(data_dir)


def run_sql(data_dir: str | Path, statement: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a statement in DuckDB and return a column-to-Spark-type mapping and the result rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        spark_types = (
            str(dtype).lower().replace("varchar", "string") for dtype in result.types
        )
        return dict(zip(result.columns, spark_types)), result.fetchall()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> list[tuple]:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, date) and isinstance(expected, str):
        return actual == day(expected)
    if isinstance(actual, Decimal) and isinstance(expected, float):
        return actual == Decimal(str(expected))
    return actual == expected


def assert_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with a 1e-9 tolerance for doubles and exact equality otherwise."""
    actual = _sort_rows(result.collect() if isinstance(result, DataFrame) else result)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    expected_schema, expected_rows = run_sql(data_dir, load_definition(query_name))
    assert result.dtypes == list(
        expected_schema.items()
    ), f"{result.dtypes} != {expected_schema}"
    assert_rows(result, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
