"""Resample a corpus to target domain weights using soft domain assignments.

A classifier assigns each document a posterior probability per domain, and the document's tokens are
attributed to the domains in those proportions. Each document then gets a sampling rate between 0
and an upper bound. The rates are fitted by projected-gradient least squares to bring each domain's
expected token count as close to its target as the bounds allow.

A document's gradient is the dot product of its posteriors with a small vector of per-domain errors.
Rates therefore need not be stored between steps: each pass replays the previous steps instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import doc_id, iter_text_slices, utf8_text
from tallyloom.llm.domains import DomainModel
from tallyloom.sources.scratch import checkpoint_to_shared_dir


@dataclass(frozen=True)
class GradientDescent:
    """Step history of an accelerated projected-gradient descent from a uniform initial rate."""

    start: float
    max_rate: float
    errors: Sequence[np.ndarray] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute each document's sampling rate from its row of posteriors."""
        rates = previous = np.full(
            len(posteriors), min(self.start, self.max_rate), np.float64
        )
        for step, errors in enumerate(self.errors):
            current = np.clip(
                rates - (posteriors * errors).sum(axis=1), 0, self.max_rate
            )
            rates = np.clip(
                current + step / (step + 3) * (current - previous), 0, self.max_rate
            )
            previous = current
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target and expected token counts per domain."""

    model: DomainModel
    descent: GradientDescent
    memberships: DataFrame
    available: Mapping[str, float]
    wanted: Mapping[str, float]
    expected: Mapping[str, float]


def fit(
    documents: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 50,
) -> Mixture:
    """Fit sampling rates, capped at ``max_rate``, so that domain token shares match ``weights``.

    Tokens are whitespace-separated words, and every row is counted. ``budget`` is the target total
    token count. It defaults to the corpus size, reduced if the scarcest domain would otherwise need
    a rate above ``max_rate``. Domains without a weight keep their current share, and weights for
    domains unknown to the model are ignored. The descent stops once a step changes no domain by
    more than ``tolerance`` times the budget. Check ``expected`` against ``wanted`` in the result:
    sampling rates cannot separate domains that the classifier cannot distinguish.
    """
    if max_rate <= 0 or min(weights.values(), default=0) < 0 or (budget or 0) < 0:
        raise ValueError("max_rate must be positive, and no weight or budget negative")
    classified = documents.select(
        doc_id(),
        _deterministic_uniform().alias("draw"),
        _classification_column(model).alias("it"),
    )
    memberships = checkpoint_to_shared_dir(classified.select("doc_id", "draw", "it.*"))
    available = _expected_tokens(
        memberships, GradientDescent(1.0, 1.0), len(model.domains)
    )
    total_tokens = max(available.sum(), 1)
    shares = _target_shares(model.domains, available / total_tokens, weights)
    if budget is None:
        budget = min(
            [total_tokens, *(max_rate * available[shares > 0] / shares[shares > 0])]
        )
    descent = GradientDescent(budget / total_tokens, max_rate)
    target = shares * budget
    expected = available * min(descent.start, max_rate)
    for _ in range(max_steps):
        if np.abs(expected - target).max() <= tolerance * budget:
            break
        # Dividing each squared error by the domain's token count makes a step size of 1 safe.
        errors = (expected - target) / np.maximum(available, 1)
        descent = replace(descent, errors=(*descent.errors, errors))
        previous, expected = expected, _expected_tokens(
            memberships, descent, len(model.domains)
        )
        if np.abs(expected - previous).max() <= tolerance * budget / 10:
            break
    totals = (
        dict(zip(model.domains, tokens.tolist()))
        for tokens in (available, target, expected)
    )
    return Mixture(model, descent, memberships, *totals)


def _target_shares(
    domains: Sequence[str], current_shares: np.ndarray, weights: Mapping[str, float]
) -> np.ndarray:
    has_weight = np.array([domain in weights for domain in domains])
    raw_weights = np.array([weights.get(domain, 0) for domain in domains], np.float64)
    return np.where(
        has_weight,
        raw_weights / (raw_weights.sum() or 1) * current_shares[has_weight].sum(),
        current_shares,
    )


def _classification_column(model: DomainModel) -> Column:
    @F.arrow_udf("tokens long, posteriors array<double>")
    def classify(texts: pa.Array) -> pa.Array:
        token_counts, posteriors = _classify_texts(model, texts)
        offsets = np.arange(len(texts) + 1) * len(model.domains)
        posterior_lists = pa.ListArray.from_arrays(offsets, posteriors.ravel())
        return pa.StructArray.from_arrays(
            [token_counts, posterior_lists], ["tokens", "posteriors"]
        )

    return classify(utf8_text())


def _classify_texts(
    model: DomainModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    token_counts = np.empty(len(texts), np.int64)
    posteriors = np.empty((len(texts), len(model.domains)))
    for chunk in iter_text_slices(texts):
        token_counts[chunk], posteriors[chunk] = model.classify(
            texts[chunk].to_pylist()
        )
    return token_counts, posteriors


def _to_matrix(posteriors: pa.Array) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), -1)


def _expected_tokens(
    memberships: DataFrame, descent: GradientDescent, num_domains: int
) -> np.ndarray:
    """Compute expected token counts in a single pass, collecting only one sum per domain."""

    def sum_tokens_by_domain(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = _to_matrix(batch["posteriors"])
            token_counts = (
                descent.rates(posteriors) * batch["tokens"].to_numpy()
            ) @ posteriors
            yield pa.record_batch(
                {"domain": np.arange(num_domains), "tokens": token_counts}
            )

    inputs = memberships.select("tokens", "posteriors")
    sums = inputs.mapInArrow(sum_tokens_by_domain, "domain long, tokens double")
    # Decimal sums are order-independent, so reruns fit identical rates.
    sums = dict(
        sums.groupBy("domain")
        .agg(F.sum(F.col("tokens").cast("decimal(28,6)")))
        .collect()
    )
    return np.array([float(sums.get(domain, 0)) for domain in range(num_domains)])


def _deterministic_uniform() -> Column:
    """Hash each document to a value in [0, 1), so retried tasks draw the same sample."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit("mixing"), doc_id(), "text"), 11)
        / 2.0**53
    )


def _copy_count(rate: Column, draw: Column) -> Column:
    return F.floor(rate + draw).cast("int")


def document_rates(mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, ``tokens``, domain ``posteriors``, ``rate`` and ``copies`` per fitted row.

    ``copies`` is the rate after hash-based stochastic rounding, so it equals the rate on average.
    """
    descent = mixture.descent

    @F.arrow_udf("double")
    def compute_rates(posteriors: pa.Array) -> pa.Array:
        return pa.array(descent.rates(_to_matrix(posteriors)))

    posteriors_by_domain = F.map_from_arrays(
        F.lit(list(mixture.model.domains)), "posteriors"
    )
    return mixture.memberships.withColumn("rate", compute_rates("posteriors")).select(
        "doc_id",
        "tokens",
        posteriors_by_domain.alias("posteriors"),
        "rate",
        _copy_count(F.col("rate"), F.col("draw")).alias("copies"),
    )


def resample(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row, unchanged, according to its ``copies`` in ``document_rates``.

    Texts are reclassified within their partitions, which is cheaper than a shuffle join with the
    rates and also works for unseen documents. Rows with a missing text or id are sampled like any
    other, and duplicate rows get the same copy count.
    """
    model, descent = mixture.model, mixture.descent

    @F.arrow_udf("double")
    def compute_rates(texts: pa.Array) -> pa.Array:
        return pa.array(descent.rates(_classify_texts(model, texts)[1]))

    copies = F.explode(
        F.array_repeat(
            F.lit(0), _copy_count(compute_rates(utf8_text()), _deterministic_uniform())
        )
    )
    return documents.select(F.struct("*").alias("row"), copies.alias("copy")).select(
        "row.*"
    )
