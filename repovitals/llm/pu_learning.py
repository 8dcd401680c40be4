"""Non-negative positive-unlabelled (PU) learning for linear classifiers (Kiryo et al., 2017).

Unlabelled examples are a mixture of both classes, of which a fraction ``prior`` is positive. The
negative-class risk can therefore be estimated without labelled negatives: it is the risk of
classifying the unlabelled examples as negative, minus ``prior`` times the risk of classifying the
positives as negative. The true risk is non-negative, so a negative estimate means the model is
overfitting the positives, and training switches to gradient ascent on that term.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from repovitals.llm import arrays

# Spark column type of one sparse matrix row.
ENTRIES_SCHEMA = "array<struct<column: int, value: double>>"


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``size`` rows, in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_lists(cls, rows: pa.ListArray) -> SparseMatrix:
        """Build a matrix from an Arrow list array of type :data:`ENTRIES_SCHEMA`."""
        columns, values = (field.to_numpy() for field in rows.flatten().flatten())
        return cls(
            len(rows),
            arrays.segment_ids(np.diff(arrays.list_offsets(rows))),
            columns,
            values,
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to the list array that :meth:`from_lists` reads. Entries must be sorted by row."""
        offsets = np.searchsorted(self.rows, np.arange(self.size + 1))
        return arrays.to_list_array(
            arrays.records(column=self.columns, value=self.values), offsets
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's sigmoid score, given one weight per column followed by the intercept."""
        margins = np.bincount(self.rows, self.values * weights[self.columns], self.size)
        return (1 + np.tanh((margins + weights[-1]) / 2)) / 2

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating every row as negative."""
        scores = self.scores(weights)
        margin_gradient = scores * (1 - scores) / self.size
        coef_gradient = np.bincount(
            self.columns, self.values * margin_gradient[self.rows], len(weights) - 1
        )
        return scores.mean(), np.append(coef_gradient, margin_gradient.sum())


class DistributedSparseMatrix(NamedTuple):
    """A DataFrame-backed sparse matrix with ``size`` rows. ``entries`` omits the empty rows."""

    size: int
    entries: DataFrame

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute :meth:`SparseMatrix.mean_score` in a single pass, using per-partition sums."""
        partial_sums = self.entries.mapInArrow(
            partial(_sum_scores_and_gradient, weights), "sums array<double>"
        )
        totals = (
            partial_sums.agg(Summarizer.sum(array_to_vector("sums")))
            .first()[0]
            .toArray()
        )
        empty_row = SparseMatrix(1, np.empty(0, int), np.empty(0, int), np.empty(0))
        empty_row_sums = (self.size - totals[0]) * np.append(
            *empty_row.mean_score(weights)
        )
        means = (totals[1:] + empty_row_sums) / self.size
        return means[0], means[1:]


def risk_and_gradient(
    positives: SparseMatrix,
    unlabelled: SparseMatrix | DistributedSparseMatrix,
    prior: float,
    weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk estimate and the gradient to use for the descent step."""
    positive_score, positive_gradient = positives.mean_score(weights)
    unlabelled_score, unlabelled_gradient = unlabelled.mean_score(weights)
    positive_risk = prior * (1 - positive_score)
    negative_risk = unlabelled_score - prior * positive_score
    negative_gradient = unlabelled_gradient - prior * positive_gradient
    if negative_risk < 0:
        return positive_risk, -negative_gradient
    return positive_risk + negative_risk, negative_gradient - prior * positive_gradient


def fit_weights(
    positives: SparseMatrix,
    unlabelled: SparseMatrix | DistributedSparseMatrix,
    prior: float,
    initial_weights: np.ndarray,
    steps: int = 300,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.03,
) -> np.ndarray:
    """Minimise the risk with full-batch Adam, decaying the learning rate linearly to zero.

    Each step costs one pass over the unlabelled rows, so momentum is kept low to avoid
    overshooting. ``l2_penalty`` regularises towards ``initial_weights`` and weakens as the number
    of positives grows.
    """
    weights = initial_weights.copy()
    moment1 = np.zeros_like(initial_weights)
    moment2 = np.zeros_like(initial_weights)
    for step, step_size in enumerate(
        np.linspace(learning_rate, 0, steps, endpoint=False), start=1
    ):
        gradient = risk_and_gradient(positives, unlabelled, prior, weights)[1]
        gradient += l2_penalty / positives.size * (weights - initial_weights)
        moment1 = 0.5 * moment1 + 0.5 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            step_size
            * moment1
            / (1 - 0.5**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
    return weights


def _sum_scores_and_gradient(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the partition's row count, sum of scores and gradient of that sum."""
    sums = np.zeros(len(weights) + 2)
    for batch in filter(len, batches):
        score, gradient = SparseMatrix.from_lists(batch.column(0)).mean_score(weights)
        sums += len(batch) * np.concatenate([[1, score], gradient])
    yield pa.record_batch({"sums": [sums]})
