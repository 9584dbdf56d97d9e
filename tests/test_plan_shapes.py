"""Tests that no physical plan shuffles a skewed customer's raw rows into a single task."""

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.catalog import QUERIES
from tallyloom.operators.skew import ROWS_PER_KEY_SETTING
from tallyloom.sources.folders import Folder
from tallyloom.sources.schemas import FACT_TABLES
from tallyloom.sources.tables import Tables
from tallyloom.streaming.live_table import LiveTable
from tests.support import configured, get_physical_plan

FACT_SCAN = re.compile(rf"FileScan .*/({'|'.join(FACT_TABLES)})\.parquet")
SKEW_MITIGATION_PATTERN = re.compile(
    r"Aggregate\(|MapInArrow combine|Filter .*NOT \(?customer_id"
    r"|rangepartitioning\(.*(_origin|part#)"
)
SETTINGS = {
    ROWS_PER_KEY_SETTING: 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 1000,
}


def shuffles_raw_facts(df):
    """Return whether fact rows are shuffled without an aggregate, skewed-key filter or salt."""
    path = []
    for line in get_physical_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [node for node in path if node[0] < depth] + [(depth, line)]
        if FACT_SCAN.search(line):
            for _, ancestor in reversed(path):
                if SKEW_MITIGATION_PATTERN.search(ancestor):
                    break
                if "Exchange " in ancestor:
                    return True
    return False


def test_detects_raw_shuffle_from_window_over_fact_table(spark, odd_dir):
    with configured(spark, SETTINGS):
        first_order_date = F.min("order_date").over(Window.partitionBy("customer_id"))
        assert shuffles_raw_facts(
            Tables(spark, odd_dir).sales.withColumn("first", first_order_date)
        )


def test_facts_are_aggregated_or_split_before_any_shuffle(spark, odd_dir, monkeypatch):
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    publish = Folder.publish
    intermediate_dfs = []

    def checkpoint_spy(df):
        intermediate_dfs.append(df)
        return checkpoint(df)

    def publish_spy(folder, df, *args):
        intermediate_dfs.append(df)
        publish(folder, df, *args)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(Folder, "publish", publish_spy)
    queries = {
        name: query for name, query in QUERIES.items() if not name.startswith("stream_")
    }
    with configured(spark, SETTINGS), ThreadPoolExecutor(6) as pool:
        results = list(pool.map(lambda query: query(spark, odd_dir), queries.values()))
        assert [
            name for name, df in zip(queries, results) if shuffles_raw_facts(df)
        ] == []
        assert [df.columns for df in intermediate_dfs if shuffles_raw_facts(df)] == []


def test_streams_pre_aggregate_before_any_shuffle(spark, odd_dir, monkeypatch):
    # A streaming query has no physical plan until it runs, so plan the same steps on a batch read.
    monkeypatch.setattr(Tables, "stream", Tables.read)
    monkeypatch.setattr(LiveTable, "catch_up", lambda table: table.changes)
    names = [name for name in QUERIES if name.startswith("stream_")]
    with configured(spark, SETTINGS):
        assert [
            name for name in names if shuffles_raw_facts(QUERIES[name](spark, odd_dir))
        ] == []
