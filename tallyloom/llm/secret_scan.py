"""Detect and redact credentials using only built-in Spark functions, without a shuffle.

Three regular expressions match secrets with a recognisable format. Character-level Markov models
detect the rest: long tokens that are far more likely to be random strings than words or identifiers.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import bind, prefix_scan
from tallyloom.llm.corpus import text
from tallyloom.llm.markov import TOKEN_CHARACTER, RandomnessModel

SECRET_KINDS = ("assign", "access", "hex", "random")
# Each pattern captures the secret in its only group, which is at the end of the match.
ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "(AKIA[A-Z0-9]{12,})"
HEX_DIGEST_PATTERN = "([0-9a-f]{32,})"
LONG_TOKEN_PATTERN = f"({TOKEN_CHARACTER}{{16,}}={{0,2}})"
MIN_ASSIGNED_LENGTH = 8
MIN_LOG_RATIO = 10.0

_RANKED_SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int>>"


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add or replace ``secrets``, an array of spans with ``kind``, ``start`` and ``end`` fields.

    Offsets are zero-based code point indices, with ``end`` exclusive. Spans are sorted by start,
    then in ``SECRET_KINDS`` order; spans of different kinds may overlap. An ``assign`` span covers
    the assigned value or, with ``whole_assignments``, the full match from the name to the end of
    the value. A ``random`` span is a token that scores at least ``min_log_ratio`` and is not already
    reported. Each row is scanned independently, and null or empty text produces no spans.
    """
    secrets = _find_secret_spans(text(), model, min_log_ratio, whole_assignments)
    return documents.withColumn("secrets", secrets)


def redact(
    documents: DataFrame,
    model: RandomnessModel,
    mask: str = "[REDACTED]",
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping or adjacent spans.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """

    def apply_mask(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _mask_spans(text(), spans, mask)).otherwise(
            F.col("text")
        )

    return documents.withColumn(
        "text", bind(_find_secret_spans(text(), model, min_log_ratio), apply_mask)
    )


def _find_secret_spans(
    content: Column,
    model: RandomnessModel,
    min_log_ratio: float,
    whole_assignments: bool = False,
) -> Column:
    candidate_spans = F.concat(
        _find_assignment_spans(content, whole_assignments),
        _find_pattern_spans(content, "access", ACCESS_KEY_PATTERN),
        _find_pattern_spans(content, "hex", HEX_DIGEST_PATTERN),
        _find_pattern_spans(
            content,
            "random",
            LONG_TOKEN_PATTERN,
            lambda token: model.score(token) >= min_log_ratio,
        ),
    )
    kinds = F.array(*map(F.lit, SECRET_KINDS))

    def deduplicate_and_label(spans: Column) -> Column:
        def should_report(span: Column, index: Column) -> Column:
            is_covered = F.coalesce(
                F.get(spans, index - 1).end >= span.end, F.lit(False)
            )
            return (span.rank != SECRET_KINDS.index("random")) | ~is_covered

        def label_span(span: Column) -> Column:
            bounds = (span[field].alias(field) for field in ("start", "end"))
            return F.struct(kinds[span.rank].alias("kind"), *bounds)

        return F.transform(F.filter(spans, should_report), label_span)

    return bind(F.sort_array(candidate_spans), deduplicate_and_label)


def _find_assignment_spans(content: Column, whole_assignments: bool) -> Column:
    """Return spans of assigned values that meet the minimum length, or of their full matches."""

    def is_long_enough(match: Column) -> Column:
        value = (
            F.regexp_extract(match, ASSIGNMENT_PATTERN, 1)
            if whole_assignments
            else match
        )
        return F.length(value) >= MIN_ASSIGNED_LENGTH

    return _find_pattern_spans(
        content,
        "assign",
        f"({ASSIGNMENT_PATTERN})" if whole_assignments else ASSIGNMENT_PATTERN,
        is_long_enough,
    )


def _find_pattern_spans(
    content: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = lambda secret: F.lit(True),
) -> Column:
    """Return spans of secrets that satisfy ``predicate``, using leftmost non-overlapping matches.

    Spark returns the matched strings but not their offsets. For the few texts that contain a
    secret, offsets are computed as a cumulative sum of the match and gap lengths.
    """

    def compute_spans(lengths: Column) -> Column:
        matches = F.regexp_extract_all(content, F.lit(pattern), 0)
        gaps = F.slice(F.split(content, pattern), 1, F.size(lengths))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            prefix_scan(segment_lengths, operator.add),
            lengths,
            lambda end, length: F.struct(
                end - length, F.lit(SECRET_KINDS.index(kind)), end
            ),
        )
        spans = F.filter(
            spans.cast(_RANKED_SPANS_SCHEMA), lambda span: span.start < span.end
        )
        return F.when(F.array_max(lengths) > 0, spans).otherwise(
            F.array().cast(_RANKED_SPANS_SCHEMA)
        )

    secrets = F.regexp_extract_all(content, F.lit(pattern), 1)
    lengths = F.transform(
        secrets, lambda secret: F.when(predicate(secret), F.length(secret)).otherwise(0)
    )
    return bind(lengths, compute_spans)


def _mask_spans(content: Column, spans: Column, mask: str) -> Column:
    # UTF-32 uses four bytes per character, so long texts can be sliced without scanning from the start.
    def join_segments(utf32_bytes: Column) -> Column:
        def build_masked_segment(masked_end: Column, index: Column) -> Column:
            next_start = F.get(spans, index + 1).start
            gap_size = (
                F.coalesce(next_start * 4, F.length(utf32_bytes)) - masked_end * 4
            )
            segment = F.concat(
                F.encode(F.lit(mask), "UTF-32"),
                F.substr(utf32_bytes, masked_end * 4 + 1, gap_size),
            )
            return F.when(
                next_start.isNull() | (next_start > masked_end),
                F.decode(segment, "UTF-32"),
            )

        return F.array_join(
            F.transform(prefix_scan(spans.end, F.greatest), build_masked_segment), ""
        )

    return F.concat(
        F.left(content, spans[0].start),
        bind(F.encode(content, "UTF-32"), join_segments),
    )
