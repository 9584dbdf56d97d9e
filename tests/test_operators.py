"""Tests that shared operators match brute-force results and spread skewed keys across tasks."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators import joins, skew
from tallyloom.operators.asof import join_state_as_of, nearest_value
from tallyloom.operators.markov import project_population
from tallyloom.operators.periods import fill_periods
from tallyloom.operators.scans import scan_distinct
from tests.support import assert_rows, configured, get_physical_plan

DAYS = [date(2020, 1, 1) + timedelta(n) for n in range(40)]


@pytest.fixture(scope="module")
def frame(spark):
    def create_df(columns, rows):
        return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns.split()))

    return create_df


@pytest.fixture(params=[5, 1000], ids=["split", "whole"])
def either_plan(request, spark):
    with configured(spark, {skew.ROWS_PER_KEY_SETTING: request.param}):
        yield


@pytest.fixture
def small_tasks(spark):
    settings = {
        skew.ROWS_PER_KEY_SETTING: 100,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, settings):
        yield


def largest_task_share(rows):
    sizes = Counter(
        row[0] for row in rows.select(F.spark_partition_id(), *rows.columns).collect()
    )
    return max(sizes.values()) / sum(sizes.values())


def test_null_safe_join_matches_null_keys(frame):
    left = frame("k a", [(None, 1), ("x", 2), ("y", 3)])
    right = frame("k b", [(None, 4), ("x", 5)])
    expected = [(None, 1, 4), ("x", 2, 5), ("y", 3, None)]
    assert_rows(joins.join_null_safe(left, right, ["k"], "left"), expected)


@pytest.mark.parametrize("heavy", [["a"], [None], ["a", None]])
def test_skew_predicate_matches_skewed_keys_and_is_never_null(
    frame, small_tasks, heavy
):
    keys = ["a", "b", None]
    df = frame("k", [(key,) for key in keys * 100 + heavy])
    result = df.select("k", skew.find_skewed_keys(df, "k")).distinct()
    assert_rows(result, [(key, key in heavy) for key in keys])


def test_key_at_threshold_is_not_skewed(frame, small_tasks):
    assert skew.find_skewed_keys(frame("k", [("a",)] * 100), "k") is None


def test_only_small_results_are_marked_for_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for size, is_broadcast in [(5, True), (6, False)]:
            joined = spark.range(9).join(
                joins.broadcast_if_small(spark.range(size)), "id"
            )
            assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast


def test_all_keys_are_treated_as_skewed_above_max_listed_keys(
    frame, small_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    df = frame("k", [(key,) for key in ["a", "b"] * 101 + ["c"]])
    assert df.filter(skew.find_skewed_keys(df, "k")).count() == 203


def repeat_by_copies(rows):
    return skew.repeat_rows(
        rows, "copies", skew.find_skewed_keys(rows, "k", F.sum("copies"))
    )


def test_repeat_rows_produces_exact_copy_counts(frame, either_plan):
    copies = {"none": 0, "one": 1, "chunk": 5, "more": 6, "chunks": 10, None: 23}
    result = repeat_by_copies(frame("k copies", copies.items()))
    assert Counter(row.k for row in result.collect()) == +Counter(copies)


def test_repeat_rows_distributes_copies_across_partitions(frame, small_tasks):
    assert largest_task_share(repeat_by_copies(frame("k copies", [(1, 20_000)]))) < 0.3


def test_salted_sort_distributes_ties_across_partitions(spark, small_tasks):
    sorted_df = skew.sort_with_salt(
        spark.range(0, 8000, 1, 8).selectExpr("least(id, 9) AS k"), "k"
    )
    assert [row.k for row in sorted_df.collect()] == [min(n, 9) for n in range(8000)]
    assert largest_task_share(sorted_df) < 0.3


def running_total(rows):
    return rows.withColumn(
        "total", F.sum("v").over(Window.partitionBy("k").orderBy("day"))
    )


def test_annotate_by_key_is_correct_with_and_without_key_splitting(frame, either_plan):
    rng = Random(0)
    rows = [(rng.choice(["a", None]), rng.choice(DAYS[:6]), v) for v in range(40)]
    rows += [("b", DAYS[0], 7)] * 2
    result = skew.annotate_by_key(
        frame("k day v", rows), "k", ["day"], running_total, ["v"]
    )
    totals = [
        sum(v for k, d, v in rows if k == key and d <= day) for key, day, _ in rows
    ]
    assert_rows(result, [(*row, total) for row, total in zip(rows, totals)])


def look_back(rows, scan):
    rows = scan.previous_row(rows, "previous")
    rows = scan.max_before(rows, "highest", F.col("v"))
    rows = scan.running_sum(rows, "total", F.col("v"))
    return rows.select(
        "k", "day", "v", F.col("previous.v").alias("last"), "highest", "total"
    )


def test_scan_is_correct_with_and_without_key_splitting(frame, either_plan):
    rng = Random(1)
    rows = [("a", rng.choice(DAYS[:6]), rng.randint(-9, 9)) for _ in range(60)]
    rows += [("b", DAYS[1], 1), ("b", DAYS[0], 2)]
    expected = []
    for key in "ab":
        seen = []
        for row in sorted({row for row in rows if row[0] == key}):
            previous = seen[-1] if seen else None
            expected.append(
                (*row, previous, max(seen, default=None), sum(seen) + row[2])
            )
            seen.append(row[2])
    assert_rows(
        scan_distinct(frame("k day v", rows), "k", ["day", "v"], look_back), expected
    )


def test_scan_removes_only_exact_duplicates(frame, either_plan):
    distinct = [(key, day, v) for key in "ab" for day in DAYS[:2] for v in (None, 1, 2)]
    result = scan_distinct(
        frame("k day v", distinct * 3), "k", ["day"], lambda rows, _: rows
    )
    assert_rows(result, distinct)


def test_single_skewed_key_is_distributed_across_partitions(spark, small_tasks):
    df = spark.range(0, 8000, 1, 8).selectExpr("1 AS k", "id div 40 AS day", "id AS v")
    assert largest_task_share(scan_distinct(df, "k", ["day", "v"], look_back)) < 0.3
    assert (
        largest_task_share(skew.annotate_by_key(df, "k", ["day"], running_total, ["v"]))
        < 0.3
    )


def test_scan_partition_size_stays_bounded_as_input_grows(spark):
    cores = spark.sparkContext.defaultParallelism
    with configured(spark, {"spark.tallyloom.rowsPerTask": 400}):
        for size in (400 * cores, 2000 * cores):
            df = spark.range(size).selectExpr("id div 2 AS k", "id AS day", "id AS v")
            result = scan_distinct(df, "k", ["day", "v"], look_back)
            assert largest_task_share(result) * size < 600


def labelled_totals(rows, labels):
    daily = rows.groupBy("k", "day").agg(F.sum("v").alias("v"))
    return (
        joins.join_null_safe(daily, labels, ["k"], "left")
        .groupBy("k", "label")
        .agg(F.sum("v"))
    )


@pytest.mark.parametrize("listed_keys", [0, 10])
@pytest.mark.parametrize("busy", ["id % 300", "7", "NULL"])
def test_summarise_matches_direct_aggregation(
    spark, frame, monkeypatch, busy, listed_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed_keys)
    key_expr = f"if(id % 3 = 0, {busy}, nullif(id % 300, 1)) AS k"
    df = spark.range(900).selectExpr(
        key_expr, "nullif(id % 4, 0) AS day", "id % 2 AS v"
    )
    labels = frame(
        "k label", [(7, "a"), (7, "a"), (8, "b"), (8, "b"), (None, "c"), (-1, "d")]
    )
    summaries = skew.key_by(df, "k").summarise(labelled_totals, labels)
    assert_rows(summaries, labelled_totals(df, labels).collect())


def test_summarise_does_not_shuffle_skewed_key_to_one_partition(spark):
    df = spark.range(0, 8000, 1, 8).selectExpr("if(id % 5 = 0, 0, id) AS k")
    with configured(spark, {skew.ROWS_PER_TASK_SETTING: 500}):
        assert (
            largest_task_share(skew.key_by(df, "k").summarise(lambda part: part)) < 0.1
        )


def test_duplicate_rows_stay_distributed_with_many_skewed_keys(
    spark, small_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "LARGEST_GROUPS", 4)
    key_expr = "if(id % 3 = 0, NULL, id % 1201) AS k"
    day_expr = "if(id % 3 = 0, 0, id % 7) AS day"
    df = spark.range(0, 210_000, 1, 8).selectExpr(key_expr, day_expr, "1 AS v")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = skew.annotate_by_key(df, "k", ["day"], running_total, ["v"])
        partition_sizes = (
            result.groupBy(F.spark_partition_id()).agg(F.count("total")).collect()
        )
        assert max(size for _, size in partition_sizes) < 2 * 210_000 / len(
            partition_sizes
        )
        assert (
            result.exceptAll(running_total(df)).isEmpty() and result.count() == 210_000
        )


def test_as_of_join_returns_latest_state_on_or_before_event_date(frame, either_plan):
    rng = Random(2)
    states = [
        (key, day, f"{key}{day}") for key in "ab" for day in rng.sample(DAYS[5:], 6)
    ]
    events = [
        (rng.choice([*"aaaabc", None]), rng.choice([*DAYS, None])) for _ in range(150)
    ]

    def get_state_as_of(key, day):
        return max(
            (s for k, d, s in states if k == key and day and d <= day), default=None
        )

    result = join_state_as_of(
        frame("k day", events), frame("k day s", states), "k", "day", "s"
    )
    assert_rows(result, [(*event, get_state_as_of(*event)) for event in events])


@pytest.mark.parametrize(("after", "value"), [(True, 3), (False, None)])
def test_nearest_value_excludes_anchor_date_and_breaks_ties_by_lowest_value(
    frame, after, value
):
    anchors = frame("k at", [("a", DAYS[5]), ("b", DAYS[5]), ("c", None)])
    values = [(0, 1), (4, None), (5, 0), (6, 4), (6, None), (6, 3), (7, 2)]
    events = frame(
        "k day v", [("a", DAYS[n], v) for n, v in values] + [("c", DAYS[9], 9)]
    )
    columns = {"key": "k", "anchor_day": "at", "event_day": "day", "value": "v"}
    result = nearest_value(anchors, events, after=after, **columns)
    assert_rows(result, [("a", value), ("b", None), ("c", None)])


def test_fill_periods_forward_fills_levels_and_zeroes_flows(frame):
    df = frame("k period flow level", [("a", 1, 5, 5), ("a", 3, 2, 7), ("b", 4, 1, 1)])
    result = fill_periods(
        df, ["k"], "period", through=F.lit(4), when_idle={"flow": F.lit(0)}
    )
    expected = [
        ("a", 1, 5, 5),
        ("a", 2, 0, 5),
        ("a", 3, 2, 7),
        ("a", 4, 0, 7),
        ("b", 4, 1, 1),
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("max_local_links", [0, 100], ids=["joins", "in_memory"])
def test_population_projection_matches_transition_matrix_powers(frame, max_local_links):
    # State 0 has no incoming transitions, and state 3 has no observed outgoing transitions.
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 1, 2),
        (1, 2, 1),
        (1, 2, 1),
        (2, 1, 1),
        (2, 3, 4),
        (3, 3, 0),
    ]
    initial_population = [(0, None, 80), (1, None, 0), (2, None, 10), (3, None, 10)]
    probs = np.array(
        [[0, 0.75, 0.25, 0], [0, 0.5, 0.5, 0], [0, 0.2, 0, 0.8], [0, 0, 0, 1]]
    )
    steps = (0, 1, 6)
    expected = [
        (step, state, float(population))
        for step in steps
        for state, population in enumerate(
            [80, 0, 10, 10] @ np.linalg.matrix_power(probs, step)
        )
    ]
    transitions = frame("source target weight", edges + initial_population)
    assert_rows(project_population(transitions, steps, max_local_links), expected)
