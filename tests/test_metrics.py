"""Tests that evaluation metrics and fold assignment match their definitions."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from repovitals.model import metrics
from repovitals.model.folds import Folds
from repovitals.operators.columns import create_literal_df
from tests.support import assert_rows_equal, pairwise_auc, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

_rng = random.Random(7)
SCORE_CASES = {
    "tiny": [
        (True, 0.9),
        (True, 0.6),
        (False, 0.6),
        (False, 0.4),
        (True, 0.3),
        (False, 0.1),
    ],
    "smooth": [(i % 4 == 0, _rng.gauss(i % 4 == 0, 1)) for i in range(2_000)],
    "ties and outliers": [
        (_rng.random() < 0.3, _rng.choice([0.0, 0.0, 1e300, math.inf, _rng.random()]))
        for _ in range(1_500)
    ],
    "one class": [(True, 0.1), (True, 0.2)],
}


def make_scores_df(spark, rows):
    return create_literal_df(spark, "active boolean, pred double", rows)


@pytest.mark.parametrize("case", SCORE_CASES)
def test_exact_approximate_and_trapezoidal_auc_match_pairwise_auc(spark, case):
    rows = SCORE_CASES[case]
    expected = pairwise_auc(SCORE_CASES[case])
    scores_df = make_scores_df(spark, [*rows, (True, None), (False, math.nan)])
    class_counts = Counter(active for active, _ in rows)
    assert_rows_equal(
        metrics.roc_auc(scores_df),
        [(class_counts[True], class_counts[False], expected)],
    )
    assert metrics.approx_roc_auc(scores_df).first().approx_auc == pytest.approx(
        expected, abs=0.005
    )

    curve = sorted(
        metrics.roc_curve(scores_df).collect(), key=lambda point: (point.tp, point.fp)
    )
    assert [p.threshold for p in curve] == [
        None,
        *sorted({s for _, s in rows}, reverse=True),
    ]
    if expected is not None:
        area = sum(
            (b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(curve, curve[1:])
        )
        assert area == pytest.approx(expected)


def test_approximate_auc_when_partition_count_exceeds_merge_fan_in(spark):
    scores_df = spark.range(30_000, numPartitions=300).selectExpr(
        "pmod(hash(id), 30000) < id AS active", "double(id DIV 7) AS pred"
    )
    exact = metrics.roc_auc(scores_df.coalesce(4)).first()
    approx_df = metrics.approx_roc_auc(scores_df)
    assert tuple(approx_df.first()) == (*exact[:2], pytest.approx(exact.auc, abs=0.005))


def test_log_loss_is_finite_and_score_at_threshold_predicts_inactive(spark):
    scores_df = make_scores_df(
        spark, [(True, 0.0), (True, 0.5), (False, 0.5), (False, 0.2)]
    )
    expected_loss = -(math.log(1e-15) + 2 * math.log(0.5) + math.log(0.8)) / 4
    assert_rows_equal(metrics.loss_and_error(scores_df), [(4, expected_loss, 0.5, 0.5)])
    expected_matrix = [
        (False, False, 2),
        (False, True, 0),
        (True, False, 2),
        (True, True, 0),
    ]
    assert_rows_equal(metrics.confusion_matrix(scores_df), expected_matrix)


def test_fold_report_pools_scores_and_includes_empty_folds(spark):
    rows = [(0, True, 0.9), (0, False, 0.8), (1, True, 0.2), (1, False, 0.1)]
    scores_df = create_literal_df(spark, "fold int, active boolean, pred double", rows)
    report_df = metrics.build_fold_report(scores_df, 3)
    expected = [(0, 2, 1, 1.0, 0.5), (1, 2, 1, 1.0, 0.5), (2, 0, 0, None, None)]
    expected += [(metrics.POOLED_FOLD, 4, 2, 0.75, 0.5)]
    assert_rows_equal(report_df.drop("log_loss"), expected)


def test_worst_predictions_break_ties_by_id(spark):
    rows = [("b", True, 0.25), ("a", True, 0.25), ("c", True, 0.5), ("d", False, 0.5)]
    scores_df = create_literal_df(
        spark, "repo_id string, active boolean, pred double", rows
    )
    worst_df = metrics.worst_predictions(scores_df, k=2).select(
        "repo_id", "place", "miss"
    )
    assert_rows_equal(worst_df, [("a", 1, 0.75), ("b", 2, 0.75), ("d", 1, 0.5)])


def test_fold_assignment_is_balanced_shuffled_and_deterministic(spark):
    repos_df = spark.range(1_002).selectExpr("format_string('%04d', id) AS repo_id")
    assignments = sorted(collect_rows(Folds().deal(repos_df)))
    folds = [fold for _, fold in assignments]
    assert Counter(folds) == {0: 251, 1: 251, 2: 250, 3: 250}
    assert max(Counter((b - a) % 4 for a, b in zip(folds, folds[1:])).values()) < 320
    assert sorted(collect_rows(Folds().deal(repos_df.repartition(5)))) == assignments
    assert sorted(collect_rows(Folds(seed=1).deal(repos_df))) != assignments
