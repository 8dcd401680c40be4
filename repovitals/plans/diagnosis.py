"""Diagnostic reports on the models behind a submission, loaded from a completed run's directory."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repovitals.analysis.profile import prediction_histogram
from repovitals.features.repos import filter_test_split, filter_train_split
from repovitals.model import contributions, curves, importance, metrics
from repovitals.model.ensemble import Ensemble
from repovitals.operators.columns import union_by_name
from repovitals.operators.skew import find_hot_keys, skew_join
from repovitals.plans.feature_build import FEATURES_TABLE
from repovitals.plans.training import MODELS
from repovitals.session import run_concurrently
from repovitals.sources.files import require_path
from repovitals.sources.storage import recover_output, scratch_table, store

REPORTS = (
    "cross_validation_report",
    "explain_predictions",
    "importance_by_fold",
    "importance_ranking",
    "model_roc_curve",
    "model_score_histogram",
    "validation_curve",
    "worst_predictions",
)


class SavedRun:
    """Loads the features and models saved in ``work``, without retraining or reading the exports.

    Each name in :data:`REPORTS` is a method with the same columns as the built-in query of that
    name.
    """

    def __init__(self, spark: SparkSession, work: str) -> None:
        require_path(spark, recover_output(spark, f"{work}/{FEATURES_TABLE}"))
        self.spark = spark
        self.features = spark.read.parquet(f"{work}/{FEATURES_TABLE}")
        self.ensemble = Ensemble.load(spark, f"{work}/{MODELS}")

    @cached_property
    def scores(self) -> DataFrame:
        """Model predictions: out-of-fold for train rows, and the ensemble mean for test rows."""
        return scratch_table(self.ensemble.score(self.features))

    def cross_validation_report(self) -> DataFrame:
        """Return AUC, log loss and error rate, per fold and pooled."""
        return metrics.build_fold_report(
            filter_train_split(self.scores), self.ensemble.folds.count
        )

    def explain_predictions(self) -> DataFrame:
        """Return each feature's contribution to each repository's score, per model."""
        return contributions.compute_contributions(self.ensemble, self.features)

    def importance_by_fold(self) -> DataFrame:
        """Return the split count of each feature in each model."""
        return importance.importance_by_fold(self.spark, self.ensemble)

    def importance_ranking(self) -> DataFrame:
        """Rank the features by their total split count across all models."""
        return importance.importance_ranking(self.importance_by_fold())

    def model_roc_curve(self) -> DataFrame:
        """Return every point on the ROC curve of the out-of-fold scores."""
        return metrics.roc_curve(filter_train_split(self.scores))

    def model_score_histogram(self) -> DataFrame:
        """Return histograms of the out-of-fold scores and the test scores."""
        return prediction_histogram(self.scores)

    def validation_curve(self) -> DataFrame:
        """Return each model's loss and error after each boosting round."""
        return curves.validation_curve(self.ensemble, filter_train_split(self.features))

    def worst_predictions(self) -> DataFrame:
        """Return the repositories with the largest prediction errors for each label."""
        return metrics.get_worst_predictions_with_context(
            self.ensemble.out_of_fold(filter_train_split(self.features))
        )


def diagnose(spark: SparkSession, work: str, output_dir: str) -> DataFrame:
    """Write a completed run's metrics, feature importance, ROC curve, histograms and a summary.

    The summary is written as ``diagnosis`` and returned, with one row per ``report`` and ``item``:

    - ``train``: a repository's out-of-fold score as ``value``, its rank within its label (worst
      prediction first) as ``place``, and the ``tpr`` and ``fpr`` at that score.
    - ``test``: a repository's score.
    - ``importance``: a feature's total split count across all models, and its rank by that count.
    - ``metric``: the pooled ``auc``, ``log_loss`` and ``error_rate``, ``n_trees`` and ``n_leaves``.
    """
    run = SavedRun(spark, work)
    train_scores_df = filter_train_split(run.scores)

    def write_report(name: str) -> DataFrame:
        return store(getattr(run, name)(), output_dir, name)

    report_names = (
        "cross_validation_report",
        "importance_by_fold",
        "model_roc_curve",
        "model_score_histogram",
    )
    cv_df, importance_df, roc_df, _ = run_concurrently(
        spark, [partial(write_report, name) for name in report_names]
    )

    roc_points_df = roc_df.selectExpr("threshold AS pred", "tpr", "fpr")
    ranked_df = skew_join(
        metrics.rank_prediction_errors(train_scores_df),
        roc_points_df,
        "pred",
        hot=find_hot_keys(train_scores_df, "pred"),
    )
    pooled_df = cv_df.filter(F.col("fold") == metrics.POOLED_FOLD).select(
        "auc", "log_loss", "error_rate"
    )
    model_sizes_df = importance_df.select("fold_no", "n_trees", "n_leaves").distinct()
    ensemble_size_df = model_sizes_df.selectExpr(
        "sum(n_trees) AS n_trees", "sum(n_leaves) AS n_leaves"
    )
    reports = [
        (
            "train",
            ranked_df.selectExpr(
                "repo_id AS item", "pred AS value", "place", "tpr", "fpr"
            ),
        ),
        (
            "test",
            filter_test_split(run.scores).selectExpr(
                "repo_id AS item", "pred AS value"
            ),
        ),
        ("importance", _rank_features(importance_df)),
        *(
            ("metric", wide_df.unpivot([], None, "item", "value"))
            for wide_df in (pooled_df, ensemble_size_df)
        ),
    ]
    summary_df = union_by_name(
        df.select(F.lit(name).alias("report"), "*") for name, df in reports
    )
    return store(summary_df, output_dir, "diagnosis")


def _rank_features(importance_df: DataFrame) -> DataFrame:
    ranking_df = importance.importance_ranking(importance_df)
    return ranking_df.selectExpr("feature AS item", "total AS value", "place")
