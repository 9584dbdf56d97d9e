"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.folders import Folder
from tallyloom.sources.footers import open_parquet

_ROW_GROUP_BYTES = 16 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory, for a job with no configured path."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[list[str]]:
    """Write ``rows`` as Parquet and yield the file URIs for tasks to read. Delete them on exit."""
    spark = rows.sparkSession
    with Folder(spark, get_shared_dir(spark)).temporary(label) as temp_dir:
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(temp_dir.path)
        yield sorted(spark.read.schema(rows.schema).parquet(temp_dir.path).inputFiles())


def read_record_batches(files: Sequence[str], rows: int) -> Iterator[pa.RecordBatch]:
    """Read a ``temporary_table`` in order within a task, in batches of at most ``rows`` rows."""
    for uri in files:
        with open_parquet(uri) as file:
            yield from file.iter_batches(rows, use_threads=False)
