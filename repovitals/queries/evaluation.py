"""Cross-validation folds, and metrics for the last-commit baseline that any model should beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repovitals.analysis.profile import prediction_histogram
from repovitals.features.repos import load_repos, with_repo_url
from repovitals.model import metrics
from repovitals.model.baseline import with_baseline_prediction, with_last_commit
from repovitals.model.folds import Folds
from repovitals.plans import submission
from repovitals.sources.inputs import Inputs
from repovitals.sources.storage import new_scratch_path


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each training repository to one of four folds that stay stable as the data grows."""
    return Folds().assign(Inputs(spark, folder)["train_repos"].select("repo_id"))


def equal_size_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the training repositories into four folds that differ in size by at most one."""
    return Folds().deal(
        Inputs(spark, folder)["train_repos"].select("repo_id", "active")
    )


def fold_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total and active rows in each fold's training and validation sets."""
    return Folds().sizes(Inputs(spark, folder)["train_repos"])


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact AUC of ranking repositories by their last commit."""
    return metrics.roc_auc(_score_by_last_commit(spark, folder))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the AUC of ranking repositories by their last commit, within 0.005."""
    return metrics.approx_roc_auc(_score_by_last_commit(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """List every point on the ROC curve of ranking repositories by their last commit."""
    return metrics.roc_curve(_score_by_last_commit(spark, folder))


def log_loss_and_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log loss, error rate and accuracy of the baseline's predicted probabilities."""
    return metrics.loss_and_error(
        _predict_baseline(Inputs(spark, folder), "train_repos")
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training repositories by true label and the baseline's predicted label."""
    return metrics.confusion_matrix(
        _predict_baseline(Inputs(spark, folder), "train_repos")
    )


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Bin the baseline's train and test predictions; differing distributions suggest a bug."""
    inputs = Inputs(spark, folder)
    return prediction_histogram(
        with_baseline_prediction(load_repos(inputs), inputs["commits"])
    )


def write_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Write the baseline's test predictions to a single submission file and read it back."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "baseline-submission")
    template = inputs.as_given("submission_template")
    submission.write_submission(
        template, _predict_baseline(inputs, "test_repos"), output, single_file=True
    )
    return submission.read_submission(spark, output)


def _score_by_last_commit(spark: SparkSession, folder: str) -> DataFrame:
    train_df, commits = Inputs(spark, folder).read("train_repos", "commits")
    last_commit_df = with_last_commit(with_repo_url(train_df), commits)
    return last_commit_df.selectExpr("active", "last_commit_date AS pred")


def _predict_baseline(inputs: Inputs, table: str) -> DataFrame:
    repos, commits = inputs.read(table, "commits")
    return with_baseline_prediction(with_repo_url(repos), commits)
