"""Detect schema differences between Parquet files using only their footers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILES_PER_TASK = 64


def open_parquet(uri: str) -> pq.ParquetFile:
    """Open a Parquet file with PyArrow, given a URI listed by Spark."""
    # PyArrow expects the s3:// scheme rather than Hadoop's s3a://.
    return pq.ParquetFile(uri.replace("s3a://", "s3://", 1))


def sample_file_per_schema(
    spark: SparkSession, files: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Return the first file, by URI, for each distinct schema (names and types) of ``columns``.

    Other columns are ignored, so the number of schemas stays small regardless of the file count.
    """
    if len(files) <= 1:
        return list(files)

    def read_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = [
                _read_schema_signature(row["uri"], row.get("footer"), columns)
                for row in batch.to_pylist()
            ]
            yield pa.record_batch({"uri": batch["uri"], "layout": signatures})

    signatures = _load_footer_sources(spark, files).mapInArrow(
        read_signatures, "uri string, layout string"
    )
    return sorted(
        uri for _, uri in signatures.groupBy("layout").agg(F.min("uri")).collect()
    )


def _load_footer_sources(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Return each file's ``uri``, plus its ``footer`` if PyArrow cannot access the file system."""
    try:
        open_parquet(files[0]).close()
    except (OSError, pa.ArrowException):
        # A Parquet file ends with the footer, its 4-byte little-endian length and the PAR1 magic.
        big_endian_bytes = F.concat(
            *(F.substring("content", -offset, 1) for offset in range(5, 9))
        )
        footer_length = F.conv(F.hex(big_endian_bytes), 16, 10)
        footer = F.substr("content", -footer_length.cast("int") - 8).alias("footer")
        binary_df = spark.read.format("binaryFile").load(list(map(unquote, files)))
        return binary_df.select(F.col("_metadata.file_path").alias("uri"), footer)
    num_partitions = min(
        math.ceil(len(files) / _FILES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return spark.createDataFrame(pa.table({"uri": files})).repartition(num_partitions)


def _read_schema_signature(
    uri: str, footer: bytes | None, columns: Sequence[str]
) -> str:
    with (
        open_parquet(uri) if footer is None else pq.ParquetFile(pa.BufferReader(footer))
    ) as file:
        leaf_columns = (
            leaf for leaf in file.schema if leaf.path.partition(".")[0] in columns
        )
        column_signatures = (
            f"{leaf.path} {leaf.physical_type} {leaf.logical_type} {leaf.max_repetition_level}"
            for leaf in leaf_columns
        )
        return ", ".join(sorted(column_signatures))
