"""I-Match fingerprints: lexicon construction, robustness to edits, and edge cases."""

import math
import re
import struct
from collections import Counter
from functools import reduce
from itertools import product
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyloom.llm import imatch
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, get_physical_plan

SETTINGS = imatch.IMatchConfig(min_idf=math.log(4.5), max_idf=math.log(120))
ROWS = [(n, generate_text(Random(n), 300)) for n in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return imatch.build_lexicon(make_documents_df(spark, ROWS, 3), SETTINGS)


def spark_xxhash64(*parts):
    """Compute Spark's ``xxhash64`` over multiple values, each passed as bytes."""
    return reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hash_terms(text):
    return {
        to_signed_int64(spark_xxhash64(term.encode()))
        for term in re.findall(r"\w+", text.lower())
    }


def reference_fingerprint(terms):
    for tier, bucket in product(range(SETTINGS.tiers), range(16)):
        tier_terms = [
            term
            for term in sorted(terms)
            if term % 2**64 < SETTINGS.shrink**tier * 2**64
        ]
        bucket_terms = [
            struct.pack("<q", term)
            for term in tier_terms
            if term // 16**tier % 16 == bucket
        ]
        yield to_signed_int64(spark_xxhash64(*bucket_terms) ^ spark_xxhash64()) >> 32


def compute_similarity_to_first(spark, lexicon, texts):
    fingerprints_df = imatch.compute_fingerprints(
        make_documents_df(spark, enumerate(texts)), lexicon, SETTINGS
    )
    first = F.lit(fingerprints_df.where("doc_id = 0").first().fingerprint)
    similarities_df = fingerprints_df.select(
        "doc_id", imatch.fingerprint_similarity(first, F.col("fingerprint"))
    )
    return [similarity for _, similarity in sorted(similarities_df.collect())][1:]


def test_lexicon_and_fingerprints_match_brute_force(spark, lexicon):
    doc_freqs = Counter(term for _, text in ROWS for term in hash_terms(text))
    lexicon_hashes = {
        term for term, count in doc_freqs.items() if 4.5 <= len(ROWS) / count <= 120
    }
    assert {row.term for row in lexicon.collect()} == lexicon_hashes and 0 < len(
        lexicon_hashes
    ) < len(doc_freqs)
    fingerprints_df = imatch.compute_fingerprints(
        make_documents_df(spark, ROWS[:30], 2), lexicon, SETTINGS
    )
    expected = [
        (n, list(reference_fingerprint(hash_terms(text) & lexicon_hashes)))
        for n, text in ROWS[:30]
    ]
    assert sorted(fingerprints_df.collect()) == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(fingerprints_df))


def test_similarity_decreases_as_more_lexicon_terms_change(spark, lexicon):
    words = ROWS[0][1].split()
    other_words = ROWS[1][1].split()
    noisy_words = [
        *(word.upper() for word in reversed(words)),
        "ka",
        "neverseen",
        "4711",
    ]
    variants = [
        words,
        noisy_words,
        words[:-4],
        words[:260] + other_words[:40],
        other_words,
    ]
    same, close, partial, unrelated = compute_similarity_to_first(
        spark, lexicon, map(" ".join, variants)
    )
    assert 1 == same >= close > partial > unrelated and close > 0.5 and unrelated < 0.1


def test_half_replaced_text_is_more_similar_than_unrelated_text(spark, lexicon):
    def make_fingerprints_df(column, texts):
        df = imatch.compute_fingerprints(
            make_documents_df(spark, enumerate(texts)), lexicon, SETTINGS
        )
        return df.withColumnRenamed("fingerprint", column)

    texts = [text for _, text in ROWS]
    spliced = [
        " ".join(a.split()[:150] + b.split()[:150]) for a, b in zip(texts, texts[1:])
    ]
    df = make_fingerprints_df("own", texts).join(
        make_fingerprints_df("spliced", spliced), "doc_id"
    )
    df = df.join(make_fingerprints_df("stranger", texts[1:]), "doc_id")
    spliced_sim, unrelated_sim = (
        imatch.fingerprint_similarity(df.own, df[name])
        for name in ("spliced", "stranger")
    )
    assert df.where(spliced_sim > unrelated_sim).count() > 0.9 * len(spliced)


def test_out_of_lexicon_texts_match_only_if_terms_match(spark, lexicon):
    texts = ["alpha beta", "Beta, alpha!", "gamma", ""]
    assert compute_similarity_to_first(spark, lexicon, texts) == [1, 0, 0]


@pytest.mark.parametrize("lexicon_terms", [0, 4, 5])
def test_falls_back_to_all_terms_when_too_few_are_in_lexicon(spark, lexicon_terms):
    words = [f"word{n}" for n in range(80)]
    lexicon_hashes = hash_terms(" ".join(words[:lexicon_terms]))
    text = " ".join(words)
    lexicon_df = spark.createDataFrame(
        [(term,) for term in lexicon_hashes], "term long"
    )
    fingerprints_df = imatch.compute_fingerprints(
        make_documents_df(spark, [(0, text)]), lexicon_df, SETTINGS
    )
    expected = reference_fingerprint(
        hash_terms(text) if lexicon_terms < 5 else lexicon_hashes
    )
    assert fingerprints_df.collect() == [(0, list(expected))]


def test_lexicon_counts_texts_with_identical_terms_once(spark, lexicon):
    duplicates = [(200 + n, ROWS[0][1].upper() + "!" * n) for n in range(100)]
    result_df = imatch.build_lexicon(
        make_documents_df(spark, ROWS + duplicates, 3), SETTINGS
    )
    assert_rows(result_df, lexicon.collect())


def test_edits_of_heavily_duplicated_text_are_more_similar_than_unrelated_text(spark):
    duplicates = [(200 + n, ROWS[0][1]) for n in range(100)]
    lexicon_df = imatch.build_lexicon(
        make_documents_df(spark, ROWS + duplicates, 3), SETTINGS
    )
    words = ROWS[0][1].split()
    other_words = ROWS[1][1].split()
    # The edits are synthetic.
    variants = [
        words,
        words[:-4] + ["neverseen"],
        words[:150] + other_words[:150],
        other_words,
    ]
    close, partial, unrelated = compute_similarity_to_first(
        spark, lexicon_df, map(" ".join, variants)
    )
    assert close > 0.5 and close > partial > unrelated


def test_near_duplicates_still_match_when_their_terms_fall_below_min_idf(spark):
    # The near-duplicates are synthetic: each has one unique term.
    duplicates = [(200 + n, f"{ROWS[0][1]} edit{n}") for n in range(100)]
    lexicon_df = imatch.build_lexicon(
        make_documents_df(spark, ROWS + duplicates, 3), SETTINGS
    )
    close, unrelated = compute_similarity_to_first(
        spark, lexicon_df, [duplicates[0][1], duplicates[1][1], ROWS[1][1]]
    )
    assert close > 0.5 and unrelated < 0.1


def test_edge_case_rows_get_expected_fingerprints(spark):
    docs_df = make_edge_case_documents_df(spark)
    lexicon_df = imatch.build_lexicon(docs_df)
    fingerprints = imatch.compute_fingerprints(
        docs_df, lexicon_df, keys=["doc_id", "term"]
    ).collect()
    assert_rows(
        [row[:2] for row in fingerprints],
        [(doc_id, "mine") for doc_id, _ in set(make_edge_case_rows())],
    )
    by_id = {row.doc_id: row.fingerprint for row in fingerprints}
    assert by_id[1] == by_id[2] == by_id[3] != by_id[4] and by_id[5] == by_id[6]


def test_documents_are_not_exploded_into_one_row_per_term(spark, lexicon):
    fingerprints_df = imatch.compute_fingerprints(
        make_documents_df(spark, ROWS[:30], 2), lexicon, SETTINGS
    )
    assert not re.search(
        "Generate|Join|ObjectHashAggregate", get_physical_plan(fingerprints_df)
    )


@pytest.mark.parametrize("listed_terms", [0, imatch.MAX_LISTED_TERMS])
def test_inlined_and_joined_lexicons_agree_on_edge_cases(
    spark, monkeypatch, listed_terms
):
    monkeypatch.setattr(imatch, "MAX_LISTED_TERMS", listed_terms)
    a, b = ROWS[0][1], ROWS[1][1]
    rows = [
        (1, a),
        (1, a),
        (1, b),
        (None, a),
        (None, a),
        (2, None),
        (2, ""),
        (3, "few words"),
    ]
    lexicon_hashes = set(sorted(hash_terms(a))[::2])
    lexicon_df = spark.createDataFrame(
        [(term,) for term in [*lexicon_hashes, *lexicon_hashes, None]], "term long"
    )
    fingerprints_df = imatch.compute_fingerprints(
        make_documents_df(spark, rows, 3), lexicon_df, SETTINGS
    )
    assert ("Join" in get_physical_plan(fingerprints_df)) == (listed_terms == 0)

    def get_expected_fingerprint(text):
        terms = hash_terms(text)
        return list(
            reference_fingerprint(
                terms & lexicon_hashes if len(terms & lexicon_hashes) >= 5 else terms
            )
        )

    distinct_rows = {(doc_id, text or "") for doc_id, text in rows}
    assert_rows(
        fingerprints_df,
        [(doc_id, get_expected_fingerprint(text)) for doc_id, text in distinct_rows],
    )


def test_empty_input_returns_no_fingerprints(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        imatch.compute_fingerprints(empty_df, imatch.build_lexicon(empty_df)).collect()
        == []
    )
