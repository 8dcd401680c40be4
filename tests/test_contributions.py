"""Test feature contributions against a reference tree traversal in NumPy."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from repovitals.features.repos import filter_train_split
from repovitals.model.boosting import QUICK_CONFIG
from repovitals.model.contributions import (
    compute_contributions,
    compute_leaf_contributions,
)
from repovitals.model.ensemble import Ensemble
from repovitals.model.folds import Folds
from repovitals.model.trees import TreeNode, read_trees
from tests.support import get_executed_plan

FEATURES = ("a", "b", "constant")


@pytest.fixture(scope="module")
def table(spark):
    df = spark.range(900).selectExpr(
        "if(id < 700, 'train', 'test') AS split",
        "lpad(id, 3, '0') AS repo_id",
        "if(id % 9 = 0, NULL, pmod(hash(id), 100)) AS a",
        "if(id % 11 = 0, double('inf'), pmod(hash(id, 1), 100)) AS b",
        "1 AS constant",
    )
    return df.withColumn(
        "active", F.expr("nvl(a, 90) + b + pmod(hash(repo_id), 60) > 140")
    )


def reference_tree_contributions(tree, feature_matrix, train_mask):
    """Return the tree's prediction and per-feature contributions for each row."""

    def predict(node):
        if not node.children:
            return np.full(len(feature_matrix), node.prediction)
        return np.where(
            feature_matrix[:, node.feature] <= node.threshold,
            *map(predict, node.children),
        )

    def accumulate_contributions(node, node_mask):
        for child, is_left in zip(node.children, (True, False)):
            child_mask = node_mask & (
                (feature_matrix[:, node.feature] <= node.threshold) == is_left
            )
            delta = (
                predictions[child_mask & train_mask].mean()
                - predictions[node_mask & train_mask].mean()
            )
            contributions[child_mask, node.feature] += delta
            accumulate_contributions(child, child_mask)

    predictions = predict(tree)
    contributions = np.zeros(feature_matrix.shape)
    accumulate_contributions(tree, np.ones(len(feature_matrix), bool))
    return predictions, contributions


def test_contributions_match_decision_path_reference(spark, table):
    config = replace(QUICK_CONFIG, rounds=3, max_depth=3)
    ensemble = Ensemble.fit(filter_train_split(table), FEATURES, config, Folds(2))
    contributions_df = compute_contributions(ensemble, table)
    assert "Exchange" not in get_executed_plan(contributions_df)
    rows = ensemble.vectorised(ensemble.folds.assign(table)).collect()
    feature_matrix = np.array([row.features for row in rows])

    for fold, model in enumerate(ensemble.models):
        actual = (
            contributions_df.where(f"model_fold = {fold}")
            .toPandas()
            .sort_values("repo_id")
        )
        train_mask = np.array(
            [row.split == "train" and row.fold != fold for row in rows]
        )
        tree_results = [
            reference_tree_contributions(tree, feature_matrix, train_mask)
            for tree in read_trees(spark, model)
        ]
        log_odds, contributions = (
            2 * np.tensordot(model.treeWeights, per_tree, 1)
            for per_tree in zip(*tree_results)
        )
        assert list(actual.in_fit) == list(train_mask)
        assert np.stack(actual.contributions) == pytest.approx(contributions, abs=1e-9)
        assert list(actual.base) == pytest.approx(
            [log_odds[train_mask].mean()] * len(rows)
        )
        assert list(actual.pred) == pytest.approx(1 / (1 + np.exp(-log_odds)))
        assert contributions[:, :2].any(axis=0).all() and not contributions[:, 2].any()


def test_contributions_are_additive_below_unreached_split():
    unreached_node = TreeNode(0.0, [], 1, 0.5, (TreeNode(5.0, []), TreeNode(7.0, [])))
    tree = TreeNode(0.0, [], 0, 0.5, (TreeNode(1.0, []), unreached_node))
    base_value, contributions = compute_leaf_contributions(tree, np.array([4, 0, 0]), 2)
    assert (base_value, contributions.tolist()) == (1, [[0, 0], [0, 4], [0, 6]])
    base_value, contributions = compute_leaf_contributions(
        TreeNode(2.0, []), np.array([0]), 2
    )
    assert (base_value, contributions.tolist()) == (2, [[0, 0]])
