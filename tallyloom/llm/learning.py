"""Shared text classifier utilities: sparse features, a bounded training set and an optimiser."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import bounded_sample, iter_text_batches
from tallyloom.llm.words import sizes_to_offsets, sizes_to_segment_ids, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with one row per document."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> SparseRows:
        num_rows, width = matrix.shape
        columns = np.tile(np.arange(width), num_rows)
        return cls(
            np.arange(num_rows + 1) * width,
            columns,
            matrix.astype(np.float32).ravel(),
            width,
        )

    @classmethod
    def from_hashes(
        cls, hashes: np.ndarray, sizes: np.ndarray, width: int
    ) -> SparseRows:
        """Build hashed features. Values are sqrt(relative frequency), so rows have unit L2 norm."""
        flat_indices = sizes_to_segment_ids(sizes) * width + (hashes % width).astype(
            np.int64
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, width)
        values = np.sqrt(counts / sizes[rows], dtype=np.float32)
        return cls(
            sizes_to_offsets(np.bincount(rows, minlength=len(sizes))),
            columns,
            values,
            width,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def beside(self, other: SparseRows) -> SparseRows:
        """Stack horizontally, appending the columns of ``other`` to those of this matrix."""
        rows = np.concatenate(
            [sizes_to_segment_ids(self.sizes), sizes_to_segment_ids(other.sizes)]
        )
        order = np.argsort(rows, kind="stable")
        columns = np.concatenate([self.columns, other.columns + self.width])[order]
        values = np.concatenate([self.values, other.values])[order]
        return SparseRows(
            self.offsets + other.offsets, columns, values, self.width + other.width
        )

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.sizes[rows]
        indices = concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            sizes_to_offsets(sizes),
            self.columns[indices],
            self.values[indices],
            self.width,
        )

    def squared(self) -> SparseRows:
        return replace(self, values=self.values**2)

    def per_row(self, ufunc: np.ufunc, entries: np.ndarray) -> np.ndarray:
        """Reduce the last axis from one value per entry to one per row; 0 for an empty row."""
        non_empty = self.sizes > 0
        result = np.zeros((*entries.shape[:-1], len(self)))
        result[..., non_empty] = ufunc.reduceat(
            entries, self.offsets[:-1][non_empty], axis=-1
        )
        return result

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``k`` weight vectors, returning shape ``(k, num_rows)``."""
        products = (vector.take(self.columns) * self.values for vector in weights)
        return np.array([self.per_row(np.add, entries) for entries in products])

    def transposed_dot(self, row_weights: np.ndarray) -> np.ndarray:
        """Multiply the transpose by ``k`` row-weight vectors, returning shape ``(k, width)``."""
        products = np.repeat(row_weights, self.sizes, axis=1) * self.values
        return np.array(
            [np.bincount(self.columns, entries, self.width) for entries in products]
        )


def build_training_set(
    inputs: DataFrame,
    labels: DataFrame,
    featurise: Callable[[pa.RecordBatch, Sequence[bytes]], SparseRows],
    num_features: int,
    max_examples: int,
) -> tuple[SparseRows, list]:
    """Collect features and labels for at most ``max_examples`` labelled documents, sorted by ID.

    ``inputs`` has ``doc_id``, a binary ``text`` and any other columns ``featurise`` reads, and
    ``labels`` has ``doc_id`` and ``label``. Each distinct (``doc_id``, ``label``) pair without
    nulls is one example. If several input rows share an ID, the one whose text sorts first is used.
    """
    sampled_labels = bounded_sample(
        labels.dropna().join(inputs, "doc_id", "semi"), max_examples
    )
    content = F.struct(
        "text", *(name for name in inputs.columns if name not in ("doc_id", "text"))
    )
    examples = inputs.join(sampled_labels, "doc_id").groupBy("doc_id", "label")
    examples = examples.agg(F.min(content).alias("content")).select(
        "doc_id", "label", "content.*"
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            features = featurise(batch, texts)
            columns = pa.ListArray.from_arrays(
                features.offsets, features.columns.astype(np.int32)
            )
            values = pa.ListArray.from_arrays(features.offsets, features.values)
            names = ["doc_id", "label", "columns", "values"]
            yield pa.record_batch(
                [batch["doc_id"], batch["label"], columns, values], names
            )

    label_type = labels.schema["label"].dataType.simpleString()
    schema = f"doc_id long, label {label_type}, columns array<int>, values array<float>"
    table = examples.mapInArrow(encode, schema).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    offsets = sizes_to_offsets(columns.value_lengths().to_numpy())
    features = SparseRows(
        offsets, columns.flatten().to_numpy(), values.flatten().to_numpy(), num_features
    )
    return features, table["label"].to_pylist()


def minimise(
    initial_params: np.ndarray,
    gradient_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    num_examples: int,
    steps: int,
    learning_rate: float,
    batch_size: int = 128,
) -> np.ndarray:
    """Run Adam with linear learning rate decay; ``gradient_fn`` takes (params, batch indices)."""
    rng = np.random.default_rng(0)
    params = initial_params.copy()
    avg_grad = np.zeros_like(initial_params)
    avg_sq_grad = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        batch = rng.choice(num_examples, min(batch_size, num_examples), replace=False)
        grad = gradient_fn(params, batch)
        avg_grad += 0.1 * (grad - avg_grad)
        avg_sq_grad += 0.01 * (grad**2 - avg_sq_grad)
        update = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-4)
        )
        params -= learning_rate * (1 - (step - 1) / steps) * update
    return params
