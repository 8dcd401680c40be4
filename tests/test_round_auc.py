"""Test that per-round AUC matches the AUC of row-level scores while shuffling only arrays."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from repovitals.model import curves, round_auc
from repovitals.model.boosting import QUICK_CONFIG
from repovitals.model.ensemble import Ensemble
from repovitals.model.folds import Folds
from repovitals.model.metrics import roc_auc
from tests.support import assert_rows_equal

FAST_SETTINGS = replace(QUICK_CONFIG, rounds=5, max_depth=3)


@pytest.fixture(scope="module")
def train(spark):
    feature_exprs = [f"pmod(hash(id, '{name}'), 100) AS {name}" for name in "abc"]
    df = spark.range(2_000, numPartitions=3).selectExpr(
        "string(id) AS repo_id", *feature_exprs
    )
    return df.withColumn("active", F.expr("a + b + c > 150"))


@pytest.fixture(scope="module")
def ensemble(train):
    return Ensemble.fit(train, ["a", "b"], FAST_SETTINGS, Folds(2))


@pytest.mark.parametrize(
    ("chosen", "rows_per_range"),
    [("true", 10_000), ("true", 100), ("active", 100), ("false", 100)],
)
def test_auc_is_exact_across_score_ranges_and_ties(
    ensemble, train, chosen, rows_per_range
):
    df = train.filter(chosen)
    expected = roc_auc(
        curves.score_by_round(ensemble, df).filter("fold = 0"), ["round_no"]
    )
    actual = round_auc.auc_by_round(
        ensemble.models[0], ensemble.vectorised(df), rows_per_range
    )
    assert_rows_equal(actual, expected)


def test_early_stopping_shuffles_one_row_per_task_and_round(train, monkeypatch):
    original_ranked = round_auc._ranked
    shuffled_row_counts = []

    def record_row_count(counts):
        shuffled_row_counts.append(counts.count())
        return original_ranked(counts)

    monkeypatch.setattr(round_auc, "_ranked", record_row_count)
    curves.fit_with_early_stopping(
        train, ["a", "b"], replace(FAST_SETTINGS, partitions=2), Folds(2)
    )
    assert shuffled_row_counts == [2 * FAST_SETTINGS.rounds] * 2
