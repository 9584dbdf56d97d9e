"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import hashlib
import operator
import re
import string
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import markov, queries, secret_scan
from tallyloom.llm.arrays import prefix_scan
from tallyloom.llm.corpus import read_documents
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, get_physical_plan, get_sample_dir

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
# Secret kind -> (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 8),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
FAKE_API_KEY = "Zk3qX9vB7tLw2RjP8mYc5HnD"


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = make_documents_df(
        spark, [(n, generate_text(Random(n), 200)) for n in range(30)]
    )
    return markov.fit(markov.build_labelled_samples(corpus_df, per_style=3000))


def find_pattern_spans(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else match.lastindex))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fuzz_texts():
    fragments = ["token", "PassWord", "api_key", "apikey", "secret", ": ", *"==\"' \n"]
    fragments += [
        "AKIA",
        "A1B2C3",
        "0123456789abcdef",
        "0123456789abcdef",
        "x.y",
        "é",
        "🙂",
        "\ufeff",
    ]
    rng = Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    arrays = [
        Random(size).choices(range(9), k=size) for size in (0, 1, 255, 256, 257, 700)
    ]
    df = spark.createDataFrame(pa.table({"a": pa.array(arrays, pa.list_(pa.int32()))}))
    result = df.select(
        prefix_scan(F.col("a"), operator.add), prefix_scan(F.col("a"), F.greatest)
    )
    assert result.collect() == [
        (list(accumulate(a)), list(accumulate(a, max))) for a in arrays
    ]


def test_pattern_spans_match_python_regex(spark, model):
    texts = [*generate_fuzz_texts(), "token=token= abcdefgh", "é token=12345678 " * 600]
    detected_kinds = set()
    for row in secret_scan.find_secrets(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == find_pattern_spans(row.text)
        detected_kinds |= {span.kind for span in row.secrets}
    assert detected_kinds == set(secret_scan.SECRET_KINDS)


def test_redact_masks_exactly_the_detected_spans(spark, model):
    scanned_df = secret_scan.find_secrets(
        make_documents_df(spark, enumerate(generate_fuzz_texts())), model
    )
    for row in secret_scan.redact(
        scanned_df.withColumn("before", scanned_df.text), model, "#"
    ).collect():
        secret_offsets = {
            i for span in row.secrets for i in range(span.start, span.end)
        }
        masked_text = "".join(
            "#" if i in secret_offsets else char for i, char in enumerate(row.before)
        )
        assert row.text == re.sub("#+", "#", masked_text)


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng, digits = Random(1), string.digits
    alphabets = [
        string.ascii_letters + digits,
        digits + "ABCDEF",
        string.ascii_lowercase + digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(200)
    ]
    identifiers = [
        "getElementsByTagName",
        "MAX_CONNECTION_RETRIES",
        "internationalization",
        "src/main/resources/application",
        "test_should_return_empty_list",
        "AbstractSingletonProxyFactoryBean",
        "content-security-policy",
        "20240101120000123456",
        *(re.sub(r"\W", "", generate_text(rng, 9)) for _ in range(300)),
    ]
    scanned = secret_scan.find_secrets(
        make_documents_df(spark, enumerate(keys + identifiers)), model
    ).collect()
    flagged = {row.text for row in scanned if row.secrets}
    assert len(flagged & set(keys)) >= 0.97 * len(keys) and not flagged & set(
        identifiers
    )


def test_model_scores_reflect_training_labels(spark):
    samples = [
        ("abababab", True),
        ("cdcdcdcd", False),
        (None, True),
        ("cd", None),
        ("", True),
    ] * 20
    model = markov.fit(
        spark.createDataFrame(samples, "token string, is_random boolean")
    )
    scores_df = spark.range(1).select(
        *(model.score(F.lit(token)) for token in ("abab", "cdcd", "", "🙂"))
    )
    random_score, non_random_score, *other_scores = scores_df.first()
    assert random_score == -non_random_score > 10 and other_scores == [0, 0]


def test_model_detects_bare_key_without_duplicating_pattern_spans(spark, model):
    df = make_documents_df(spark, [(1, f"use {FAKE_API_KEY} or token: {FAKE_API_KEY}")])
    spans = secret_scan.find_secrets(df, model).first().secrets
    assert spans == [("random", 4, 28), ("assign", 39, 63)]


def test_edge_case_rows_are_unchanged_and_plan_has_no_python_udfs_or_shuffles(
    spark, model
):
    redacted_df = secret_scan.redact(make_edge_case_documents_df(spark), model).select(
        "doc_id", "text", "secrets"
    )
    assert_rows(redacted_df, [(*row, "mine") for row in make_edge_case_rows()])
    sample_df = read_documents(spark, get_sample_dir("sf0.001"))
    plan = get_physical_plan(secret_scan.find_secrets(sample_df, model))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_empty_corpus_produces_usable_model(spark):
    empty_df = make_documents_df(spark, [])
    model = markov.fit(markov.build_labelled_samples(empty_df, per_style=500))
    assert secret_scan.redact(empty_df, model).collect() == []
    redacted_df = secret_scan.redact(
        make_documents_df(spark, [(1, FAKE_API_KEY)]), model
    )
    assert redacted_df.first().text == "[REDACTED]"


def test_report_assignment_spans_start_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        (None, 0, 0, 0, ""),
        ("password = 1234567", 0, 0, 0, ""),
        ("🙂 PassWord = '12345678'", 1, 0, 0, "assign:2:22"),
        (f'token = "{"0a" * 16}"', 1, 0, 1, "assign:0:41,hex:9:41"),
        (f"token=x my_api_key:AKIA{'A' * 12}", 1, 1, 0, "assign:11:35,access:19:35"),
        (f"secret={FAKE_API_KEY}", 1, 0, 0, "assign:0:31"),
    ]
    df = make_documents_df(spark, enumerate(case[0] for case in cases))
    df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
            0,
        )
        for doc_id, (_, *counts, serialised_spans) in enumerate(cases)
    ]
    assert_rows(queries.secret_report(spark, str(tmp_path)), expected)


def test_sample_report_matches_brute_force_without_false_positives(spark):
    expected = []
    for row in read_documents(spark, get_sample_dir("sf0.01")).collect():
        spans = find_pattern_spans(row.text, whole=True)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected.append((row.doc_id, *counts, digest, serialised_spans, 0))
    assert_rows(queries.secret_report(spark, get_sample_dir("sf0.01")), expected)
