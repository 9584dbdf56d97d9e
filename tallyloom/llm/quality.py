"""Document quality classifier: a factorisation machine over word, structure and metadata features.

Each feature has a weight and a small latent factor vector, and pairwise interactions are the dot
products of those vectors. The model can therefore learn that repetition signals low quality in long
texts but not in short ones, while still scoring a document in time linear in its length.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyloom.llm.corpus import doc_id, iter_text_slices, utf8_text
from tallyloom.llm.learning import SparseRows, minimise, build_training_set
from tallyloom.llm.words import hash_words, sizes_to_segment_ids

# Byte classes whose relative frequencies describe a text's structure.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{}~",
    b"|\t",
    b"\n",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)],
    np.float64,
)
# One frequency per byte class, plus six length and repetition statistics.
NUM_STATISTICS = len(BYTE_CLASSES) + 6
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 5


@dataclass(frozen=True)
class FeatureExtractor:
    """Build feature vectors from text statistics, a bias term, hashed words and hashed metadata.

    ``metadata`` holds column names or SQL expressions. Numeric values are bucketed by powers of
    two, other values are treated as categorical, and null is its own category.
    """

    metadata: Sequence[str] = ()
    word_buckets: int = 1 << 14
    metadata_buckets: int = 1 << 10

    @property
    def width(self) -> int:
        return NUM_STATISTICS + 1 + self.word_buckets + self.metadata_buckets

    def tags(self, documents: DataFrame) -> Column:
        """Return an array column with one hash per metadata expression."""
        hashes = []
        for expression in self.metadata:
            value = F.expr(expression)
            if isinstance(documents.select(value).schema[0].dataType, NumericType):
                value = F.signum(value) * F.floor(
                    F.log2(F.abs(value.cast("double")) + 1)
                )
            hashes.append(F.xxhash64(F.lit(expression), value))
        return F.array(*hashes).cast("array<long>").alias("tags")

    def rows(self, texts: Sequence[bytes], tags: pa.ListArray) -> SparseRows:
        word_hashes, word_counts = hash_words(text.lower().split() for text in texts)
        bag_of_words = SparseRows.from_hashes(
            word_hashes, word_counts, self.word_buckets
        )
        tag_hashes = tags.flatten().to_numpy()
        tag_counts = tags.value_lengths().to_numpy()
        metadata = SparseRows.from_hashes(tag_hashes, tag_counts, self.metadata_buckets)
        dense = np.column_stack(
            [
                _compute_text_statistics(texts, word_hashes, word_counts, bag_of_words),
                np.ones(len(texts)),
            ]
        )
        return SparseRows.from_dense(dense).beside(metadata).beside(bag_of_words)


def _compute_text_statistics(
    texts: Sequence[bytes],
    word_hashes: np.ndarray,
    word_counts: np.ndarray,
    bag_of_words: SparseRows,
) -> np.ndarray:
    """Compute the ``NUM_STATISTICS`` byte class, length and repetition statistics for each text."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    safe_lengths = np.maximum(byte_counts.sum(axis=1), 1)
    safe_word_counts = np.maximum(word_counts, 1)
    segment_ids = sizes_to_segment_ids(word_counts)
    is_adjacent_repeat = (word_hashes[1:] == word_hashes[:-1]) & (
        segment_ids[1:] == segment_ids[:-1]
    )
    max_term_frequency = np.rint(
        bag_of_words.per_row(np.maximum, bag_of_words.values) ** 2 * word_counts
    )
    return np.column_stack(
        [
            byte_counts @ _BYTE_CLASS_MATRIX / safe_lengths[:, None],
            np.log1p(word_counts),
            np.log(safe_lengths / safe_word_counts),
            (word_counts - bag_of_words.sizes) / safe_word_counts,
            np.maximum(max_term_frequency - 1, 0) / safe_word_counts,
            np.bincount(segment_ids[1:][is_adjacent_repeat], minlength=len(texts))
            / safe_word_counts,
            [_repeated_line_share(text) for text in texts],
        ]
    )


def _repeated_line_share(text: bytes) -> float:
    lines = [line for line in text.splitlines() if line]
    return 1 - len(set(lines)) / len(lines) if lines else 0.0


def compute_margins(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log-odds and its per-factor sums.

    ``parameters[0]`` holds the linear weights and the rest hold the factors. The pairwise term is
    half the difference between the squared sum and the sum of squares, avoiding a loop over pairs.
    """
    sums = rows.dot(parameters)
    sum_of_squares = rows.squared().dot(
        (parameters[1:] ** 2).sum(axis=0, keepdims=True)
    )[0]
    return (
        sums[0] + (sum(factor_sum**2 for factor_sum in sums[1:]) - sum_of_squares) / 2,
        sums[1:],
    )


def loss_gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean logistic loss."""
    margin, factor_sums = compute_margins(parameters, rows)
    errors = ((_sigmoid(margin) - labels) / len(labels))[None]
    gradient = rows.transposed_dot(np.vstack([errors, errors * factor_sums]))
    gradient[1:] -= parameters[1:] * rows.squared().transposed_dot(errors)
    return gradient


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _statistic_indices(rows: SparseRows) -> np.ndarray:
    return rows.offsets[:-1, None] + np.arange(NUM_STATISTICS)


def _standardise(rows: SparseRows, mean: np.ndarray, stddev: np.ndarray) -> SparseRows:
    values = rows.values.copy()
    indices = _statistic_indices(rows)
    values[indices] = np.clip(
        (values[indices] - mean) / stddev, -_MAX_Z_SCORE, _MAX_Z_SCORE
    )
    return replace(rows, values=values)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine. Its size depends on its settings, not on the corpus."""

    features: FeatureExtractor
    centre: np.ndarray
    spread: np.ndarray
    parameters: np.ndarray

    def probabilities(self, texts: pa.Array, tags: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for chunk in iter_text_slices(texts):
            rows = self.features.rows(texts[chunk].to_pylist(), tags[chunk])
            rows = _standardise(rows, self.centre, self.spread)
            scores[chunk] = _sigmoid(compute_margins(self.parameters, rows)[0])
        return pa.array(scores)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    extractor: FeatureExtractor = FeatureExtractor(),
    rank: int = 8,
    max_examples: int = 10_000,
    steps: int = 400,
    l2_penalty: float = 1e-3,
) -> QualityModel:
    """Train a quality classifier on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Up to ``max_examples`` labelled documents are sampled by hash. Features are extracted from the
    full texts on the executors, and only the features are collected. Labels that contain a null or
    match no document are ignored, and duplicates count once. With no labels, every score is 0.5.
    """
    inputs = documents.select(doc_id(), utf8_text(), extractor.tags(documents))
    rows, targets = build_training_set(
        inputs,
        labels.select(doc_id(), F.col("quality").cast("int").alias("label")),
        lambda batch, texts: extractor.rows(texts, batch["tags"]),
        extractor.width,
        max_examples,
    )
    initial_params = np.zeros((1 + rank, extractor.width))
    if not targets:
        return QualityModel(
            extractor, np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS), initial_params
        )
    statistics, targets = rows.values[_statistic_indices(rows)], np.array(targets)
    mean = statistics.mean(axis=0)
    stddev = np.maximum(statistics.std(axis=0), _MIN_STDDEV)
    rows = _standardise(rows, mean, stddev)
    initial_params[1:] = np.random.default_rng(0).normal(
        0, 0.01, initial_params[1:].shape
    )

    def compute_gradient(parameters: np.ndarray, batch: np.ndarray) -> np.ndarray:
        return (
            loss_gradient(parameters, rows.take(batch), targets[batch])
            + l2_penalty * parameters
        )

    return QualityModel(
        extractor,
        mean,
        stddev,
        minimise(initial_params, compute_gradient, len(rows), steps, 0.03),
    )


def _score(documents: DataFrame, model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array, tags: pa.Array) -> pa.Array:
        return model.probabilities(texts, tags)

    return predict_quality(utf8_text(), model.features.tags(documents))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column, the probability that a document is high quality.

    Every row is scored independently and without a shuffle, regardless of its id or text length,
    including empty texts. Rows with identical text and metadata get identical scores.
    """
    return documents.withColumn("score", _score(documents, model))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return documents.filter(_score(documents, model) >= threshold)
