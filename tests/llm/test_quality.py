"""The factorisation machine quality model: scores, gradients, held-out accuracy and edge cases."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import quality, queries
from tallyloom.llm.corpus import bounded_sample, read_labels
from tallyloom.llm.learning import SparseRows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, get_physical_plan, get_sample_dir


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(5, 7))
    parameters = rng.normal(size=(4, 7))
    pair_weights = parameters[1:].T @ parameters[1:]
    expected = [
        x @ parameters[0]
        + sum(pair_weights[i, j] * x[i] * x[j] for i, j in combinations(range(7), 2))
        for x in features
    ]
    margins = quality.compute_margins(parameters, SparseRows.from_dense(features))[0]
    assert margins == pytest.approx(expected, rel=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = SparseRows.from_hashes(
        rng.integers(0, 99, 12), np.array([5, 0, 3, 4]), 6
    )
    parameters = rng.normal(size=(3, 6))
    labels = np.array([1, 0, 0, 1])

    def compute_loss(weights):
        margins = quality.compute_margins(weights, features)[0]
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    steps = 1e-6 * np.eye(18).reshape(18, 3, 6)
    expected = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    gradient = quality.loss_gradient(parameters, features, labels)
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


def test_learning_text_metadata_interaction_requires_latent_factors(spark):
    # A document is labelled high quality if its language matches its site's declared language.
    rng, languages = Random(2), ["north", "south"]
    docs_df = make_documents_df(
        spark, [(n, generate_text(rng, 40, languages[n % 2])) for n in range(400)]
    )
    docs_df = docs_df.withColumn("site", F.expr("doc_id div 2 % 2 = 1"))
    docs_df = docs_df.withColumn("quality", F.expr("int(site = (doc_id % 2 = 1))"))

    def compute_accuracy(rank):
        model = quality.fit(
            docs_df,
            docs_df.filter("doc_id < 300"),
            quality.FeatureExtractor(["site"], 512),
            rank,
        )
        held_out_rows = quality.score(docs_df.filter("doc_id >= 300"), model).collect()
        return np.mean([round(row.score) == row.quality for row in held_out_rows])

    assert compute_accuracy(rank=4) > 0.97 and compute_accuracy(rank=0) < 0.7


def test_held_out_sample_documents_meet_per_class_recall_thresholds(spark):
    data_dir = get_sample_dir("sf0.01")
    scores_df = queries.quality_scores(spark, data_dir).filter("held_out")
    rows = scores_df.join(read_labels(spark, data_dir), "doc_id").collect()
    for label, min_recall in [(0, 0.9), (1, 0.98)]:
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= min_recall
        )


def test_model_is_independent_of_held_out_labels_and_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(Random(n), 20)) for n in range(30)]
    )
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 2 AS quality")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    baseline_model = queries.fit_quality_model(docs_df, labels_df)
    refitted_model = queries.fit_quality_model(
        docs_df.repartition(3), labels_df.withColumn("quality", flipped_label)
    )
    assert np.array_equal(baseline_model.parameters, refitted_model.parameters)


def test_training_sample_is_bounded_and_deterministic(spark):
    sampled_rows = bounded_sample(spark.range(0, 5000, 1, 7), 50).collect()
    assert len(sampled_rows) == 50
    assert_rows(
        bounded_sample(spark.range(5000).union(spark.range(9)), 50), sampled_rows
    )


def test_scoring_handles_edge_case_rows_and_labels_without_shuffle(spark):
    docs_df = make_edge_case_documents_df(spark)
    label_rows = [
        (1, 0),
        (2, 0),
        (5, 1),
        (5, 1),
        (6, 1),
        (7, 0),
        (7, 1),
        (4, None),
        (None, 1),
        (99, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = quality.fit(
        docs_df,
        labels_df,
        quality.FeatureExtractor(["nullif(doc_id, 9) * 0", "label"], 256),
    )
    scored = quality.score(docs_df, model).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (5, 6)}) == 1
    assert len({row.score for row in scored if row.doc_id in (1, 2)}) == 1
    filtered_df = quality.filter_by_quality(docs_df, model).select(
        "doc_id", "text", "score"
    )
    assert_rows(
        filtered_df,
        [(row.doc_id, row.text, "mine") for row in scored if row.score >= 0.5],
    )
    unshuffled_df = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "label", F.lit("a")
    )
    assert "Exchange" not in get_physical_plan(quality.score(unshuffled_df, model))


def test_every_document_scores_one_half_without_labels(spark):
    empty_df = make_documents_df(spark, [])
    model = quality.fit(empty_df, empty_df.withColumn("quality", F.lit(1)))
    assert quality.score(empty_df, model).collect() == []
    assert {
        row.score
        for row in quality.score(make_edge_case_documents_df(spark), model).collect()
    } == {0.5}
