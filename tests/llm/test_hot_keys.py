"""Skew handling: results match a plain join, and hot keys are spread across tasks."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import hot_keys, search, simhash, substrings
from tallyloom.llm.components import connected_components
from tallyloom.sources.scratch import checkpoint_to_shared_dir
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import assert_rows, configured

NUM_ROWS = 3600
DUPLICATE_TEXT = generate_text(Random(-1), 25, "south")


@pytest.fixture(autouse=True)
def without_adaptive_help(spark):
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, settings):
        yield


def skewed_documents(spark):
    rows = [
        (n, generate_text(Random(n), 25) if n % 3 else DUPLICATE_TEXT)
        for n in range(NUM_ROWS)
    ]
    return checkpoint_to_shared_dir(make_documents_df(spark, rows, 8))


def collect_and_assert_balanced(df):
    """Collect the rows, asserting that every partition holds less than a fifth of them."""
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5
    return [row[:-1] for row in rows]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_skewed_join_matches_plain_join(spark, how, hot):
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "id", f"if(id % 3 = 0, {hot}, id) AS key"
    )
    lookup_df = spark.range(8000).selectExpr("nullif(id, 1) AS key", "-id AS value")
    joined_rows = collect_and_assert_balanced(
        hot_keys.join_skewed(skewed_df, lookup_df, "key", how)
    )
    assert_rows(joined_rows, skewed_df.join(lookup_df, "key", how).collect())


def test_hot_keys_over_the_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 2)
    skewed_df = spark.range(9000).selectExpr("least(id % 6, 4) AS key")
    assert hot_keys.find_hot_keys(skewed_df.groupBy("key").count(), "key") == [4, 0]
    assert (
        hot_keys.join_skewed(skewed_df, spark.range(5).toDF("key"), "key").count()
        == 9000
    )


def test_find_near_duplicates_labels_large_group_without_skew(spark):
    groups_df = simhash.find_near_duplicates(skewed_documents(spark)).drop(
        "fingerprint"
    )
    assert_rows(
        collect_and_assert_balanced(groups_df),
        [(n, n if n % 3 else 0) for n in range(NUM_ROWS)],
    )


def test_connected_components_merges_linked_star_graphs_without_skew(spark):
    edges_df = spark.range(1, NUM_ROWS).selectExpr(
        "if(id = 1, 0, id % 2) AS a", "id AS b"
    )
    assert_rows(
        collect_and_assert_balanced(connected_components(edges_df)),
        [(n, 0) for n in range(NUM_ROWS)],
    )


def test_search_handles_duplicate_queries_without_skew(spark):
    docs_df = skewed_documents(spark)
    index_df = checkpoint_to_shared_dir(search.build_index(docs_df))
    hits_df = search.search(index_df, docs_df.toDF("query_id", "text"), k=1)
    top_hits = dict(collect_and_assert_balanced(hits_df.select("query_id", "doc_id")))
    assert len(top_hits) == NUM_ROWS and {
        top_hits[n] for n in range(0, NUM_ROWS, 3)
    } == {0}


def test_remove_repeats_handles_duplicate_rows_without_skew(spark):
    skewed_id = F.expr(f"if(doc_id > 0 AND doc_id % 3 = 0, {NUM_ROWS}, doc_id)")
    deduped_df = substrings.remove_repeats(
        skewed_documents(spark).withColumn("doc_id", skewed_id)
    )
    expected = [(NUM_ROWS, 25) if n and n % 3 == 0 else (n, 0) for n in range(NUM_ROWS)]
    assert_rows(
        collect_and_assert_balanced(deduped_df.select("doc_id", "n_removed")), expected
    )
