"""Domain mixing with soft assignments: classification, sampling rates and resampling."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import domains, mixing, queries
from tallyloom.llm.corpus import read_documents
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, get_sample_dir

LANGUAGES = ["north"] * 6 + ["south"] * 3 + ["east"]
UNIFORM_WEIGHTS = {"north": 1, "south": 1, "east": 1}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build 1500 monolingual documents and 300 that are half ``north`` and half ``east``."""
    rng = Random(0)
    texts = [
        generate_text(rng, rng.randint(20, 60), LANGUAGES[n % 10]) for n in range(1500)
    ]
    texts += [
        f"{generate_text(rng, 20)} {generate_text(rng, 20, 'east')}" for _ in range(300)
    ]
    return make_documents_df(spark, enumerate(texts), 3)


@pytest.fixture(scope="module")
def model(corpus):
    domain = F.lit(LANGUAGES)[F.col("doc_id") % 10].alias("domain")
    labels_df = corpus.filter("doc_id < 1000").select("doc_id", domain)
    return domains.fit(corpus, labels_df, max_examples=300, buckets=1024)


def test_classifies_held_out_single_and_mixed_domain_documents(corpus, model):
    rows = corpus.filter("doc_id >= 1000").orderBy("doc_id").collect()
    posteriors = model.classify([row.text.encode() for row in rows])[1]
    assert [
        model.domains[index] for index in posteriors[:500].argmax(axis=1)
    ] == LANGUAGES * 50
    east, north, south = posteriors[500:].mean(axis=0)
    assert min(east, north) > 0.1 > south and posteriors.sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("max_rate", [1.0, 4.0])
def test_expected_tokens_meet_targets_within_rate_bounds(corpus, model, max_rate):
    mixture = mixing.fit(corpus, model, UNIFORM_WEIGHTS, max_rate=max_rate)
    rows = mixing.document_rates(mixture).collect()
    rates, copies = np.array([(row.rate, row.copies) for row in rows]).T
    assert len(rows) == 1800 and 0 <= rates.min() and rates.max() <= max_rate
    for domain, target in mixture.wanted.items():
        weights = np.array([row.tokens * row.posteriors[domain] for row in rows])
        assert target == pytest.approx(sum(mixture.wanted.values()) / 3)
        assert weights @ rates == pytest.approx(mixture.expected[domain])
        assert mixture.expected[domain] == pytest.approx(target, rel=0.02)
        standard_error = np.sqrt(weights**2 @ (rates % 1 * (1 - rates % 1)))
        assert abs(weights @ (copies - rates)) < 3 * standard_error
    sampled_counts = Counter(
        row.doc_id for row in mixing.resample(corpus.repartition(2), mixture).collect()
    )
    assert sampled_counts == +Counter({row.doc_id: row.copies for row in rows})


def test_infeasible_targets_converge_to_least_squares_optimum(corpus, model):
    mixture = mixing.fit(
        corpus, model, {"north": 0, "south": 1, "east": 3}, 60_000, 2.0, 1e-4
    )
    rows = mixing.document_rates(mixture).collect()
    posteriors = np.array(
        [[row.posteriors[domain] for domain in model.domains] for row in rows]
    )
    tokens = posteriors * np.array([[row.tokens] for row in rows])
    available = tokens.sum(axis=0)
    targets = np.array(list(mixture.wanted.values()))
    optimal_rates = np.ones(len(rows))
    for _ in range(5000):
        optimal_rates = np.clip(
            optimal_rates
            - posteriors @ ((optimal_rates @ tokens - targets) / available),
            0,
            2,
        )
    assert list(mixture.expected.values()) == pytest.approx(
        optimal_rates @ tokens, rel=0.01
    )
    assert mixture.expected["east"] < 0.8 * mixture.wanted["east"]


def test_unweighted_domain_keeps_its_token_share(corpus, model):
    mixture = mixing.fit(
        corpus, model, {"north": 1, "south": 1, "west": 5}, max_steps=0
    )
    assert mixture.wanted["east"] == pytest.approx(mixture.available["east"])
    assert mixture.wanted["north"] == pytest.approx(mixture.wanted["south"])


def test_edge_case_rows_are_resampled_unchanged_at_fitted_rates(spark, model):
    docs_df = make_edge_case_documents_df(spark)
    mixture = mixing.fit(docs_df, model, UNIFORM_WEIGHTS, budget=100_000, max_steps=3)
    rates = mixing.document_rates(mixture).collect()
    sampled_rows = mixing.resample(docs_df, mixture).collect()
    assert (
        len(rates) == len(make_edge_case_rows())
        and len(sampled_rows) == sum(row.copies for row in rates) > 0
    )
    assert set(sampled_rows) <= set(docs_df.collect())


def test_resample_is_noop_without_labels_or_documents(spark):
    for docs_df in (make_edge_case_documents_df(spark), make_documents_df(spark, [])):
        untrained_model = domains.fit(
            docs_df, docs_df.withColumn("domain", F.lit(None))
        )
        assert_rows(
            mixing.resample(
                docs_df, mixing.fit(docs_df, untrained_model, UNIFORM_WEIGHTS)
            ),
            docs_df.collect(),
        )


def test_true_language_shares_match_target_weights_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    rates_df = queries.mixing_rates(spark, data_dir).join(
        read_documents(spark, data_dir), "doc_id"
    )
    tokens_by_lang = dict(
        rates_df.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("rate"))).collect()
    )
    shares = {
        lang: count / sum(tokens_by_lang.values())
        for lang, count in tokens_by_lang.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.01)
