"""Schema-validated access to a directory of input tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.sources import schemas
from tallyloom.sources.folders import Folder
from tallyloom.sources.footers import sample_file_per_schema

# A query takes a SparkSession and the input data directory.
Query = Callable[[SparkSession, str], DataFrame]

_GIGABYTE = 1 << 30


@lru_cache(maxsize=64)
def _read_cached_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    """Infer the first file's schema. This runs a job, so it is cached until ``stamp`` changes."""
    return spark.read.parquet(path).schema


class Tables:
    """Reader for the tables under ``data_dir``, each a file or directory named ``<name>.parquet``.

    A directory may be partitioned by its date column.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._root = Folder(spark, data_dir)
        self._checked_files: set[str] = set()

    def read(self, table: str) -> DataFrame:
        """Read the table's declared columns. Raises ``SchemaError`` on a schema mismatch."""
        schema = schemas.SCHEMAS[table]
        return (
            self.spark.read.schema(schema)
            .parquet(self.check(table).path)
            .select(*schema.names)
        )

    def stream(self, table: str, batch_bytes: int | None = None) -> DataFrame:
        """Stream the table's existing and new files. Its directory may initially be empty.

        A backlog is split into micro-batches of ``batch_bytes``, by default one gigabyte per core.
        """
        batch_bytes = (
            batch_bytes or self.spark.sparkContext.defaultParallelism * _GIGABYTE
        )
        source = self._location(table)
        self.check_arrivals(table)
        # The file source requires a directory or a glob, so a single file is matched with a glob.
        path = (
            f"{self._root.path}/{{{table}}}.parquet"
            if source.is_file()
            else source.path
        )
        reader = self.spark.readStream.schema(schemas.SCHEMAS[table])
        # The default maxFileAge skips files that are more than a week older than the newest one.
        return reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        ).parquet(path)

    def check_arrivals(self, table: str) -> None:
        """Run ``check_every_file`` on a streaming source. Call this before each micro-batch."""
        source = self._location(table)
        if not source.exists() or not source.is_empty():
            self.check_every_file(table)

    def fingerprint(self, *tables: str) -> str:
        """Return a fingerprint that changes when the files of any of the tables change."""
        return "; ".join(
            f"{table}: {self._location(table).fingerprint()}" for table in tables
        )

    def check(self, table: str) -> Folder:
        """Validate the first file against the declared schema and return the table's location."""
        source = self._location(table)
        if not source.exists():
            raise FileNotFoundError(f"no table {table} at {source.path}")
        schemas.check_schema(
            table, _read_cached_schema(self.spark, source.path, source.stamp())
        )
        return source

    def check_every_file(self, table: str) -> None:
        """Validate column names and types in every file this instance has not yet checked.

        Spark would silently read a missing column as nulls, and reinterpret a decimal or integer as
        the declared type of the same width. Footers are read on the executors; no rows are scanned.
        """
        source = self.check(table)
        if source.is_file():
            return
        new_files = set(self.read(table).inputFiles()) - self._checked_files
        reader = self.spark.read.option("basePath", source.path)
        for uri in sample_file_per_schema(
            self.spark, sorted(new_files), schemas.SCHEMAS[table].names
        ):
            schemas.check_schema(table, reader.parquet(unquote(uri)).schema, uri)
        self._checked_files |= new_files

    def _location(self, table: str) -> Folder:
        return self._root / f"{table}.parquet"

    @cached_property
    def sales(self) -> DataFrame:
        return self.read(schemas.SALES)

    @cached_property
    def menu(self) -> DataFrame:
        return self.read(schemas.MENU)

    @cached_property
    def members(self) -> DataFrame:
        return self.read(schemas.MEMBERS)

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.read(schemas.SUBSCRIPTIONS)

    @cached_property
    def plans(self) -> DataFrame:
        return self.read(schemas.PLANS)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read(schemas.TRANSACTIONS)

    @cached_property
    def nodes(self) -> DataFrame:
        return self.read(schemas.NODES)

    @cached_property
    def regions(self) -> DataFrame:
        return self.read(schemas.REGIONS)
