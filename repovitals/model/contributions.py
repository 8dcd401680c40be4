"""Feature contributions: how much each feature raises or lowers a repository's log-odds.

A node's value is its tree's mean log-odds output over the training rows that reach the node. Each
step along a repository's decision path attributes the change in value to the split feature.
Contributions depend only on the leaf, so they are precomputed per leaf and then looked up.

A saved tree only has statistics for the subsample it was trained on, so the rows in each leaf are
recounted. This takes one aggregation per model, whose result is bounded by the model size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.features.names import KEY_COLUMNS
from repovitals.model.ensemble import Ensemble, apply_model
from repovitals.model.trees import TreeNode, read_trees
from repovitals.operators.columns import union_by_name
from repovitals.session import run_concurrently


def compute_contributions(ensemble: Ensemble, features_df: DataFrame) -> DataFrame:
    """Compute contributions per row and model for the stored feature table used in training.

    Returns ``model_fold``, ``in_fit`` (whether that model trained on the row), the probability
    ``pred``, the model's mean log-odds ``base``, and ``contributions`` in ``ensemble.features``
    order. Base and contributions sum to the log-odds of ``pred``. The effect of a missing value is
    attributed to its own feature.
    """
    rows = ensemble.vectorised(ensemble.folds.assign(features_df)).select(
        *KEY_COLUMNS, "fold", "features"
    )
    tasks = [
        partial(_explain_fold, ensemble, fold, rows)
        for fold in range(len(ensemble.models))
    ]
    return union_by_name(run_concurrently(features_df.sparkSession, tasks))


def compute_leaf_contributions(
    tree: TreeNode, leaf_counts: np.ndarray, n_features: int
) -> tuple[float, np.ndarray]:
    """Return the root value and, for each leaf, the feature contributions along its decision path.

    An internal node that no row reaches inherits its parent's value.
    """
    leaves = [node for node in tree.walk() if not node.children]
    counts = dict(zip(map(id, leaves), leaf_counts))

    def compute_node_value(node: TreeNode, default: float) -> float:
        if not node.children:
            return node.prediction
        leaf_stats = [
            (counts[id(leaf)], leaf.prediction)
            for leaf in node.walk()
            if not leaf.children
        ]
        total = sum(count for count, _ in leaf_stats)
        return (
            sum(count * margin for count, margin in leaf_stats) / total
            if total
            else default
        )

    def traverse(
        node: TreeNode, node_value: float, contribs: np.ndarray
    ) -> Iterator[np.ndarray]:
        if not node.children:
            yield contribs
        for child in node.children:
            child_contribs = contribs.copy()
            child_value = compute_node_value(child, node_value)
            child_contribs[node.feature] += child_value - node_value
            yield from traverse(child, child_value, child_contribs)

    root_value = compute_node_value(tree, 0.0)
    return root_value, np.array(list(traverse(tree, root_value, np.zeros(n_features))))


def _explain_fold(ensemble: Ensemble, fold: int, rows: DataFrame) -> DataFrame:
    model = ensemble.models[fold]
    scored_df = apply_model(model, rows, probability="pred", leaves="leaves")
    in_fit = F.expr(f"split = 'train' AND fold != {fold}")
    leaves = vector_to_array("leaves").cast("array<int>")

    trees = read_trees(rows.sparkSession, model)
    counts = np.zeros((len(trees), 2**ensemble.settings.max_depth))
    leaf_counts_df = (
        scored_df.filter(in_fit)
        .select(F.posexplode_outer(leaves))
        .groupBy("pos", "col")
        .count()
    )
    for tree, leaf, count in leaf_counts_df.collect():
        counts[tree, leaf] = count

    base, contrib_tables = 0.0, []
    for tree, weight, leaf_counts in zip(trees, model.treeWeights, counts, strict=True):
        root_value, leaf_contribs = compute_leaf_contributions(
            tree, leaf_counts, len(ensemble.features)
        )
        # Spark's tree outputs sum to half the log-odds.
        base += 2 * weight * root_value
        contrib_tables.append(2 * weight * leaf_contribs)
    return scored_df.select(
        *KEY_COLUMNS,
        F.lit(fold).alias("model_fold"),
        in_fit.alias("in_fit"),
        vector_to_array("pred")[1].alias("pred"),
        F.lit(float(base)).alias("base"),
        _sum_contributions(contrib_tables, leaves).alias("contributions"),
    )


def _sum_contributions(contrib_tables: list[np.ndarray], leaves: Column) -> Column:
    """Look up the contributions of a row's leaf in each tree and sum them across trees."""

    def sum_batch(batch: pa.Array) -> pa.Array:
        leaves_by_tree = (
            batch.flatten().to_numpy().reshape(len(batch), len(contrib_tables)).T
        )
        sums = sum(
            table[leaf_indices]
            for table, leaf_indices in zip(contrib_tables, leaves_by_tree)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * sums.shape[1], sums.ravel()
        )

    return F.arrow_udf(sum_batch, "array<double>")(leaves)
