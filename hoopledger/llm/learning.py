"""Shared classifier utilities: bounded training samples, sparse feature matrices and an Adam optimiser.

Features are extracted on the executors, and only the sample's features are collected to the driver for training.
Model size is fixed by the feature space, so the model can be serialised with the tasks that score the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from hoopledger.llm.arrays import (
    lengths_to_offsets,
    pack,
    positions_within_runs,
    run_sums,
    unpack,
)

SPARSE_ROW_TYPE = "struct<columns binary, values binary>"

# Adam's moment decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix, stored as flat column indices and values plus the entry count of each row."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int, num_columns: int
    ) -> SparseRows:
        """Build a count matrix from (row, column) index pairs."""
        flat_indices, counts = np.unique(
            rows * num_columns + columns.astype(np.int64), return_counts=True
        )
        return cls(
            flat_indices % num_columns,
            counts.astype(np.float64),
            np.bincount(flat_indices // num_columns, minlength=num_rows),
        )

    @classmethod
    def of_dense(cls, matrix: np.ndarray) -> SparseRows:
        rows, columns = np.nonzero(matrix)
        return cls(
            columns, matrix[rows, columns], np.bincount(rows, minlength=len(matrix))
        )

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> SparseRows:
        columns, lengths = unpack(rows.field("columns"), np.int32)
        return cls(columns, unpack(rows.field("values"), np.float32)[0], lengths)

    def to_arrow(self) -> pa.StructArray:
        offsets = lengths_to_offsets(self.lengths)
        fields = [
            pack(self.columns.astype(np.int32), offsets),
            pack(self.values.astype(np.float32), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["columns", "values"])

    def with_values(self, values: np.ndarray) -> SparseRows:
        return SparseRows(self.columns, values, self.lengths)

    def scaled(self, row_scales: np.ndarray) -> SparseRows:
        return self.with_values(self.values * np.repeat(row_scales, self.lengths))

    def beside(self, other: SparseRows, column_offset: int) -> SparseRows:
        """Stack two matrices horizontally, shifting the columns of ``other`` by ``column_offset``."""
        row_ends = np.repeat(lengths_to_offsets(self.lengths)[1:], other.lengths)
        columns = np.insert(self.columns, row_ends, other.columns + column_offset)
        return SparseRows(
            columns,
            np.insert(self.values, row_ends, other.values),
            self.lengths + other.lengths,
        )

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.lengths[row_indices]
        entry_indices = np.repeat(
            lengths_to_offsets(self.lengths)[row_indices], lengths
        ) + positions_within_runs(lengths)
        return SparseRows(
            self.columns[entry_indices], self.values[entry_indices], lengths
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return run_sums(self.values * weights[self.columns], self.lengths)

    def transposed_dot(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.scaled(row_weights).values, num_columns)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the rows of ``docs`` for at most ``max_rows`` labelled ids, sampled by hash, with the label as ``target``.

    Null labels and labels with no matching document are ignored. Multiple labels for one document are averaged.
    """
    targets = labels.select(
        "doc_id", col(label_col).cast("double").alias("target")
    ).dropna()
    targets = (
        targets.groupBy("doc_id")
        .agg(avg("target").alias("target"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    return docs.join(
        broadcast(targets.orderBy(xxhash64("doc_id")).limit(max_rows)), "doc_id"
    )


def collect_training_data(
    sample: DataFrame, features: Column, key: str = "doc_id"
) -> tuple[SparseRows, np.ndarray]:
    """Collect a bounded sample's features and targets, deduplicated and sorted by key so partitioning has no effect."""
    rows = sample.select(
        key, struct("target", features.alias("features")).alias("example")
    )
    examples = (
        rows.groupBy(key)
        .agg(F.min("example").alias("example"))
        .select(key, "example.*")
        .toArrow()
        .sort_by(key)
    )
    return (
        SparseRows.from_arrow(examples["features"].combine_chunks()),
        examples["target"].to_numpy(),
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_log_odds(targets: np.ndarray) -> float:
    """Return the log odds of the positive class with add-one smoothing, which gives 0 for empty input."""
    return float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))


def run_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.random.Generator], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place using Adam with linear learning rate decay. ``gradient_fn`` samples each batch."""
    rng = np.random.default_rng(0)
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = rate * (1 - (step - 1) / steps) * bias_correction
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(rng), first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (gradient - m)
            v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + _EPSILON)


@dataclass(frozen=True)
class LogisticRegression:
    bias: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        targets: np.ndarray,
        num_features: int,
        penalty: float,
        steps: int = 400,
        batch_rows: int = 512,
    ) -> LogisticRegression:
        """Minimise the mean log loss plus ``penalty`` times half the squared L2 norm of the weights."""
        model = cls(np.array(prior_log_odds(targets)), np.zeros(num_features))

        def compute_gradients(rng: np.random.Generator) -> list[np.ndarray]:
            batch_indices = rng.integers(len(targets), size=batch_rows)
            batch = features.take(batch_indices)
            errors = (model.probabilities(batch) - targets[batch_indices]) / batch_rows
            return [
                errors.sum(),
                batch.transposed_dot(errors, num_features) + penalty * model.weights,
            ]

        if len(targets):
            run_adam([model.bias, model.weights], compute_gradients, steps, rate=0.2)
        return model

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return sigmoid(self.bias + features.dot(self.weights))
