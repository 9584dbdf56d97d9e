"""A classifier that predicts per-domain probabilities for each document."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import doc_id, utf8_text
from tallyloom.llm.learning import SparseRows, minimise, build_training_set
from tallyloom.llm.words import hash_words

UNLABELLED = "unlabelled"


@dataclass(frozen=True)
class DomainModel:
    """Multinomial logistic regression over hashed words, with a row of weights per domain."""

    domains: Sequence[str]
    weights: np.ndarray

    def classify(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and a row of posterior probabilities for each text."""
        word_counts, features = _extract_features(texts, self.weights.shape[1] - 1)
        return word_counts, _predict_posteriors(self.weights, features).T


def _extract_features(
    texts: Sequence[bytes], buckets: int
) -> tuple[np.ndarray, SparseRows]:
    hashes, word_counts = hash_words(text.lower().split() for text in texts)
    intercept = SparseRows.from_dense(np.ones((len(texts), 1)))
    return word_counts, intercept.beside(
        SparseRows.from_hashes(hashes, word_counts, buckets)
    )


def _predict_posteriors(weights: np.ndarray, features: SparseRows) -> np.ndarray:
    logits = features.dot(weights)
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    buckets: int = 1 << 14,
    steps: int = 200,
    l2_penalty: float = 1e-5,
) -> DomainModel:
    """Train a classifier on ``labels`` (``doc_id``, ``domain``), e.g. sources, languages or topics.

    At most ``max_examples`` labelled documents are sampled by hash, and only their features are
    collected to the driver. Labels that contain a null or match no document are ignored. If none
    remain, the model has a single domain, ``UNLABELLED``.
    """
    features, train_labels = build_training_set(
        documents.select(doc_id(), utf8_text()),
        labels.select(doc_id(), F.col("domain").cast("string").alias("label")),
        lambda batch, texts: _extract_features(texts, buckets)[1],
        buckets + 1,
        max_examples,
    )
    domains = sorted(set(train_labels)) or [UNLABELLED]
    initial_weights = np.zeros((len(domains), features.width))
    if len(domains) == 1:
        return DomainModel(domains, initial_weights)
    one_hot = np.array(
        [[label == domain for label in train_labels] for domain in domains]
    )

    def gradient(weights: np.ndarray, batch: np.ndarray) -> np.ndarray:
        batch_features = features.take(batch)
        errors = (
            _predict_posteriors(weights, batch_features) - one_hot[:, batch]
        ) / len(batch)
        return batch_features.transposed_dot(errors) + l2_penalty * weights

    return DomainModel(
        domains, minimise(initial_weights, gradient, len(features), steps, 0.3)
    )
