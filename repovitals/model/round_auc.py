"""Exact AUC after each boosting round, without exploding to one row per repository and round.

Tasks pre-aggregate label counts per distinct score in each batch and shuffle them as arrays, keyed
by round and score range. Each range is then ranked independently, as in ``metrics.roc_auc``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from repovitals.model.boosting import get_leaf_margins
from repovitals.model.ensemble import apply_model
from repovitals.model.metrics import auc_from_ranges
from repovitals.operators.ordering import RANGE_COL
from repovitals.session import get_shuffle_partitions

ROWS_PER_RANGE = 100_000

_SAMPLES_PER_RANGE = 50
_SCORES_PER_BATCH = 2_000_000
_COUNTS_SCHEMA = f"""round_no bigint, {RANGE_COL} bigint,
    pred array<double>, n_active array<int>, n_inactive array<int>"""
_RANGE_STATS_SCHEMA = f"round_no bigint, {RANGE_COL} bigint, n_active bigint, n_inactive bigint, wins_within double"

# Maps each row's leaf indices to scores, returning an array of shape (n_rounds, n_rows).
Scorer = Callable[[pa.Array], np.ndarray]


def auc_by_round(
    model: GBTClassificationModel, rows: DataFrame, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Compute the class counts and ``auc`` over all rows for each ``round_no``.

    ``rows`` needs ``features`` and ``active`` columns. It is read more than once, so checkpoint it.
    """
    score = _make_scorer(get_leaf_margins(rows.sparkSession, model))
    rows = rows.dropna(subset=["active"])
    bounds = _compute_range_bounds(model, rows, score, rows_per_range)
    range_stats_df = _ranked(_count_labels(_predict_leaves(model, rows), score, bounds))
    return auc_from_ranges(range_stats_df, ["round_no"])


def _predict_leaves(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    leaves = vector_to_array("leaves").cast("array<int>").alias("leaves")
    return apply_model(model, rows, leaves="leaves").select("active", leaves)


def _make_scorer(margins: list[list[float]]) -> Scorer:
    margin_lookups = [np.array(tree_margins) for tree_margins in margins]

    def score(leaves: pa.Array) -> np.ndarray:
        leaves_by_tree = (
            leaves.flatten().to_numpy().reshape(len(leaves), len(margin_lookups)).T
        )
        sums = np.stack(
            [
                lookup[leaf_indices]
                for lookup, leaf_indices in zip(margin_lookups, leaves_by_tree)
            ]
        )
        # Add in the same order as prefix_sums so that floating-point rounding produces the same ties.
        for stride in (1 << level for level in range(len(margin_lookups).bit_length())):
            sums[stride:] = sums[stride:] + sums[:-stride]
        return 1 / (1 + np.exp(-sums))

    return score


def _compute_range_bounds(
    model: GBTClassificationModel, rows: DataFrame, score: Scorer, rows_per_range: int
) -> np.ndarray:
    """Estimate each round's score range boundaries. They balance the load and do not affect the AUC."""
    n_rows = rows.count()
    empty_bounds = np.empty((model.getNumTrees, 0))
    n_ranges = min(
        math.ceil(n_rows / rows_per_range), get_shuffle_partitions(rows.sparkSession)
    )
    if n_ranges < 2:
        return empty_bounds
    sample_df = rows.sample(min(1.0, n_ranges * _SAMPLES_PER_RANGE / n_rows), seed=0)
    scores = score(
        _predict_leaves(model, sample_df).toArrow()["leaves"].combine_chunks()
    )
    return (
        np.quantile(scores, np.arange(1, n_ranges) / n_ranges, axis=1).T
        if scores.size
        else empty_bounds
    )


def _count_labels(leaves_df: DataFrame, score: Scorer, bounds: np.ndarray) -> DataFrame:
    batch_size = max(1, _SCORES_PER_BATCH // len(bounds))

    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        active = batch["active"].to_numpy(zero_copy_only=False)
        for round_no, (scores, round_bounds) in enumerate(
            zip(score(batch["leaves"]), bounds), start=1
        ):
            unique_scores, score_indices = np.unique(scores, return_inverse=True)
            counts = {
                name: np.bincount(
                    score_indices[mask], minlength=len(unique_scores)
                ).astype(np.int32)
                for name, mask in (("n_active", active), ("n_inactive", ~active))
            }
            offsets = [
                0,
                *np.searchsorted(unique_scores, round_bounds),
                len(unique_scores),
            ]
            for range_id, (low, high) in enumerate(pairwise(offsets)):
                if low < high:
                    range_counts = {
                        name: values[low:high] for name, values in counts.items()
                    }
                    yield {
                        "round_no": round_no,
                        RANGE_COL: range_id,
                        "pred": unique_scores[low:high],
                        **range_counts,
                    }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield pa.RecordBatch.from_pylist(
                    list(count_batch(batch.slice(start, batch_size)))
                )

    return leaves_df.mapInArrow(count_partition, _COUNTS_SCHEMA)


def _ranked(counts: DataFrame) -> DataFrame:
    def compute_range_stats(group: pa.Table) -> pa.Table:
        def flatten_column(name: str) -> np.ndarray:
            return group[name].combine_chunks().flatten().to_numpy()

        _, score_indices = np.unique(flatten_column("pred"), return_inverse=True)
        active, inactive = (
            np.bincount(score_indices, flatten_column(name))
            for name in ("n_active", "n_inactive")
        )
        totals = {
            "n_active": int(active.sum()),
            "n_inactive": int(inactive.sum()),
            "wins_within": float(np.sum(active * (np.cumsum(inactive) - inactive / 2))),
        }
        group_key = {name: group[name][0].as_py() for name in ("round_no", RANGE_COL)}
        return pa.Table.from_pylist([group_key | totals])

    return counts.groupBy("round_no", RANGE_COL).applyInArrow(
        compute_range_stats, _RANGE_STATS_SCHEMA
    )
