"""Shared training utilities for the text classifiers: bounded sampling, sparse features and gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import sanitize_text
from tallyhouse.llm.ragged import RaggedArray


@dataclass(frozen=True)
class SampleLimit:
    """Limits on the distinct text count and total bytes of a training sample. Texts are never truncated."""

    max_docs: int = 10_000
    max_bytes: int = 24 << 20


def sampling_columns(text_col: str) -> list[Column]:
    """Return the text hash and byte length columns required by ``collect_training_sample``."""
    return [
        F.xxhash64(sanitize_text(text_col)).alias("text_hash"),
        F.octet_length(sanitize_text(text_col)).alias("n_bytes"),
    ]


def collect_training_sample(
    docs: DataFrame, text_col: str, labelled_docs: DataFrame, sample_limit: SampleLimit
) -> tuple[pa.Array, np.ndarray]:
    """Collect a deterministic sample of distinct texts and their labels, averaged across duplicates.

    ``labelled_docs`` must have ``sampling_columns`` and a numeric ``label``, so selection avoids shuffling texts.
    """
    text_stats = labelled_docs.groupBy("text_hash").agg(
        F.max("n_bytes"), F.avg("label")
    )
    labels = {}
    remaining_bytes = sample_limit.max_bytes
    for text_hash, n_bytes, label in (
        text_stats.orderBy("text_hash").limit(sample_limit.max_docs).collect()
    ):
        if n_bytes <= remaining_bytes:
            labels[text_hash], remaining_bytes = label, remaining_bytes - n_bytes
    sampled_hashes = docs.sparkSession.createDataFrame(
        pa.table({"text_hash": pa.array(labels, pa.int64())})
    )
    texts = docs.select(
        *sampling_columns(text_col), sanitize_text(text_col).alias("text")
    )
    sampled_texts = texts.join(
        F.broadcast(sampled_hashes), "text_hash", "left_semi"
    ).select("text_hash", "text")
    sample = sampled_texts.distinct().toArrow().sort_by("text_hash")
    return sample["text"].combine_chunks(), np.array(
        [labels[key] for key in sample["text_hash"].to_pylist()]
    )


@dataclass(frozen=True)
class SparseRowMatrix:
    """A compressed sparse row (CSR) matrix, stored as each row's nonzero column indices and values."""

    columns: RaggedArray
    values: np.ndarray

    @classmethod
    def from_bags(cls, bags: RaggedArray, divisors: np.ndarray) -> SparseRowMatrix:
        """Build one row per bag of column indices, with occurrence counts normalized by the row's divisor."""
        packed_indices, counts = np.unique(
            bags.owners << 32 | bags.values, return_counts=True
        )
        row_indices = packed_indices >> 32
        columns = RaggedArray.from_lengths(
            packed_indices.astype(np.int32),
            np.bincount(row_indices, minlength=len(bags)),
        )
        return cls(columns, (counts / divisors[row_indices]).astype(np.float32))

    @classmethod
    def concat(cls, matrices: Sequence[SparseRowMatrix]) -> SparseRowMatrix:
        """Stack the matrices vertically, in order."""
        return cls(
            RaggedArray.concat([matrix.columns for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return self.columns.with_values(
            self.values * weights.astype(np.float32)[self.columns.values]
        ).sums()

    def transposed_dot(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(
            self.columns.values,
            self.values * np.repeat(row_weights, self.columns.lengths),
            n_columns,
        )


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    learning_rates: np.ndarray,
) -> None:
    """Update ``parameters`` in place using Adam (Kingma and Ba, 2015), taking one step per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step, lr in enumerate(learning_rates, 1):
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            parameter -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-12)
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0.0, -logits))
