"""Tests for substring deduplication against a brute-force comparison of word windows."""

import hashlib
from random import Random

import numpy as np
import pytest

from tallyloom.llm import queries, substrings, windows
from tallyloom.llm.corpus import read_documents
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, get_sample_dir


def reference_substring_dedup(rows, window_size):
    """Yield each document's ID, its words, and the words not covered by a repeated window."""
    seen = set()
    for doc_id, text in sorted(rows):
        words, duplicate_positions = text.encode().split(), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(ngram)
        yield doc_id, words, [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]


def test_rolling_hashes_match_direct_polynomial_evaluation():
    word_hashes = np.random.default_rng(0).integers(0, 2**64, 30, dtype=np.uint64)
    expected = [
        sum(
            int(word_hash) * 1001**power
            for power, word_hash in enumerate(word_hashes[i : i + 4][::-1])
        )
        % 2**64
        for i in range(27)
    ]
    assert windows.rolling_hashes(word_hashes, 4, 1001).tolist() == expected
    assert windows.rolling_hashes(word_hashes[:3], 4, 1001).tolist() == []


def test_window_serialisation_round_trips_with_low_size_overhead():
    doc_ids = np.array([2**63 - 1, -(2**63), 0])
    extracted = windows.extract_windows(
        doc_ids, [generate_text(Random(n), 500).encode() for n in range(3)], 5, 1
    )
    serialised = windows.serialise_windows(extracted)
    assert np.array_equal(
        windows.deserialise_windows(serialised, len(extracted)), extracted
    )
    assert len(serialised) < 9 * len(extracted)


@pytest.mark.parametrize(
    ("window", "sizing"),
    [(1, {}), (5, {}), (5, {"bucket_size": 100, "max_fan_out": 3})],
    ids=["single words", "one shuffle", "several shuffles"],
)
def test_remove_repeats_matches_brute_force(spark, window, sizing):
    rng = Random(1)
    doc_ids = rng.sample(range(-500, 500), 120)
    rows = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randrange(90))))
        for doc_id in doc_ids
    ]
    result = substrings.remove_repeats(
        make_documents_df(spark, rows, 5), window, **sizing
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in result
    ]
    expected = [
        (doc_id, len(words), len(words) - len(retained_words), retained_words)
        for doc_id, words, retained_words in reference_substring_dedup(rows, window)
    ]
    assert sorted(actual) == expected


def test_windows_merge_into_maximal_intervals_and_whitespace_is_preserved(spark):
    rows = [
        (1, "a b c d e f"),
        (2, "x\ta b c d\n\ny  A b c d e f a b c\nz\n"),
        (3, "q q q q q"),
    ]
    result = (
        substrings.remove_repeats(make_documents_df(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed for row in result] == [[], [(1, 5), (7, 15)], [(1, 5)]]
    assert [row.text for row in result] == ["a b c d e f", "x\ty  A z\n", "q "]


def test_shared_passage_is_retained_only_in_first_document(spark):
    passage = generate_text(Random(2), 60)
    rows = [(n, f"start{n} {passage} end{n}") for n in range(600)]
    result = substrings.find_repeated_intervals(
        make_documents_df(spark, rows, 6)
    ).collect()
    assert sorted(result) == [(n, [(1, 61)]) for n in range(1, 600)]


def test_remove_repeats_handles_edge_case_rows(spark):
    df = make_edge_case_documents_df(spark)
    result = substrings.remove_repeats(df)
    removed_counts = {6: 60, -8: 27}
    expected = [
        (n, len((text or "").encode().split()), removed_counts.get(n, 0))
        for n, text in make_edge_case_rows()
    ]
    actual = result.collect()
    assert_rows([(row.doc_id, row.n_words, row.n_removed) for row in actual], expected)
    unchanged_rows = [
        (row.doc_id, row.text) for row in actual if row.doc_id not in removed_counts
    ]
    assert_rows(
        unchanged_rows,
        [row for row in make_edge_case_rows() if row[0] not in removed_counts],
    )
    assert {row.start for row in actual} == {"mine"} and result.columns.count(
        "removed"
    ) == 1


def test_documents_with_duplicate_ids_are_unchanged_but_count_as_prior_occurrences(
    spark,
):
    rows = [
        (1, "a b c"),
        (2, "a b c x y"),
        (2, "p q r"),
        (3, "p q r s"),
        (None, "a b c"),
    ]
    result = substrings.remove_repeats(make_documents_df(spark, rows), window=3).select(
        "doc_id", "text"
    )
    assert_rows(result, [*rows[:3], (3, "s"), rows[4]])


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeats(make_documents_df(spark, [])).collect() == []


def test_sample_digests_match_brute_force(spark):
    rows = (
        read_documents(spark, get_sample_dir("sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(retained_words),
            hashlib.sha256(b" ".join(retained_words)).hexdigest(),
        )
        for doc_id, words, retained_words in reference_substring_dedup(rows, 20)
    ]
    assert_rows(queries.repeated_passages(spark, get_sample_dir("sf0.001")), expected)
