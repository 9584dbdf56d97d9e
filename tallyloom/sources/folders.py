"""Hadoop file system paths and atomic, write-once publishing of Parquet directories."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)


class OutputConflictError(RuntimeError):
    """Raised when an output path already contains results produced from different inputs."""


class Folder:
    """A path on any Hadoop file system that supports atomic directory renames."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._location).isFile()

    def is_empty(self) -> bool:
        return len(self._files.listStatus(self._location)) == 0

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def stamp(self) -> tuple[int, int]:
        """Return this path's own size and modification time, without listing its contents."""
        status = self._files.getFileStatus(self._location)
        return status.getLen(), status.getModificationTime()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files are added, removed or rewritten."""
        summary = self._files.getContentSummary(self._location)
        mtime = self._files.getFileStatus(self._location).getModificationTime()
        return (
            f"{summary.getFileCount()} files, {summary.getLength()} bytes, at {mtime}"
        )

    def claim(self, run_id: str, input_fingerprint: str) -> None:
        """Record a run's input fingerprint so that a restart with different inputs is rejected."""
        marker_dir = self / "_inputs" / run_id
        digest = hashlib.sha256(input_fingerprint.encode()).hexdigest()
        if any(name != digest for name in marker_dir.names()):
            raise OutputConflictError(
                f"{run_id} was started in {self.path} from other inputs"
            )
        self._files.mkdirs((marker_dir / digest)._location)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a unique temporary path under this directory and delete it on exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._location, True)

    def is_published(self) -> bool:
        return (self / "_SUCCESS").exists()

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to this path as Parquet, unless an earlier run already published it.

        Files are written to a hidden sibling staging directory and committed with an atomic rename,
        so partial output is never visible. Existing data is never overwritten or appended to.
        """
        if self.is_published():
            logger.info("keeping %s from an earlier run", self.path)
            return
        if self.exists():
            raise OutputConflictError(
                f"{self.path} exists and is not a finished result"
            )
        parent = self._files.makeQualified(self._location).getParent().toString()
        with Folder(self.spark, parent).temporary(".staging") as staging:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.partitionBy(*partition_by).parquet(staging.path)
            if not self.exists() and not self._files.rename(
                staging._location, self._location
            ):
                raise OSError(f"could not rename {staging.path} to {self.path}")
        logger.info("stored %s", self.path)

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish ``df`` to this path and read the stored table back."""
        self.publish(df, partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path).select(*df.columns)
