"""Shared pytest fixtures for the Spark session and input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import build_session
from tallyloom.sources.folders import Folder
from tests.odd_tables import make_edge_case_tables
from tests.support import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Retaining query plans for the default 1,000 executions would exhaust the default heap.
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Sequence[Sequence]], DataFrame]:
    """Return a factory that creates a DataFrame with the schema of the named input table."""
    return lambda name, rows: spark.createDataFrame(make_arrow_table(name, rows))


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Inject a one-time failure before or after publishing a folder ending in ``name``."""
    original_publish = Folder.publish

    def inject_failure(name: str, after: bool = False) -> None:
        def failing_publish(folder: Folder, *args: object) -> None:
            is_target = folder.path.endswith(name)
            if after or not is_target:
                original_publish(folder, *args)
            if is_target:
                monkeypatch.setattr(Folder, "publish", original_publish)
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Folder, "publish", failing_publish)

    return inject_failure


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
