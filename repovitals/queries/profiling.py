"""Data profiling queries for exploring the exports and features before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repovitals.analysis import profile, quality, sketches
from repovitals.features.commits import commit_totals, with_commit_metrics
from repovitals.features.metadata import with_comma_counts
from repovitals.features.names import MODEL_FEATURES
from repovitals.features.repos import load_repos, filter_train_split, with_repo_url
from repovitals.features.table import compute_features, with_ratios
from repovitals.operators.columns import union_by_name
from repovitals.operators.histogram import compute_histograms
from repovitals.plans import feature_build
from repovitals.sources.inputs import Inputs
from repovitals.sources.storage import new_scratch_path

_BIN_COLUMNS = ("bin_no", "lo", "hi", "count AS n_repos")
_LOG_TABLES = ("commits", "issues", "pulls")
_HEAVY_TAILED_FEATURES = (
    "n_files",
    "n_stars",
    "star_file_ratio",
    "n_commits",
    "file_par_commit",
)


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and columns of each export."""
    return quality.table_shapes(Inputs(spark, folder).all_as_given())


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Write a data quality report of nulls, duplicate ids, unparseable values and mismatched lists."""
    return feature_build.validate_inputs(
        Inputs(spark, folder), new_scratch_path(spark, "validation")
    )


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report unmatched records and repositories with no matching data in the feature joins."""
    inputs = Inputs(spark, folder)
    return quality.join_coverage(
        load_repos(inputs), *inputs.read("repo_meta", *_LOG_TABLES)
    )


def describe_repo_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, distinct count and mode of each column in the train and test lists."""
    split_dfs = Inputs(spark, folder).read("train_repos", "test_repos")
    return union_by_name(
        profile.describe_string_columns(repos).selectExpr(f"'{split}' AS split", "*")
        for split, repos in zip(("train", "test"), split_dfs)
    )


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count the active and inactive training repositories."""
    return profile.label_balance(Inputs(spark, folder)["train_repos"])


def histogram_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 50-bin histograms of star and file counts to compare train and test distributions."""
    inputs = Inputs(spark, folder)
    counts = with_comma_counts(load_repos(inputs), inputs["repo_meta"])
    bins = compute_histograms(
        counts, ["n_stars", "n_files"], profile.split_cohorts(), 50
    )
    return bins.selectExpr("feature", "cohort AS split", *_BIN_COLUMNS)


def histogram_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 500-bin histograms of merge counts for all, active and inactive training repositories."""
    train_df = _load_train_with_commit_totals(Inputs(spark, folder))
    return compute_histograms(
        train_df, ["n_merge"], profile.label_cohorts(), 500
    ).selectExpr("cohort", *_BIN_COLUMNS)


def log_histogram_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 500-bin log-scale histograms of five heavy-tailed features by label."""
    inputs = Inputs(spark, folder)
    train_df = with_ratios(
        with_comma_counts(_load_train_with_commit_totals(inputs), inputs["repo_meta"])
    )
    bins = compute_histograms(
        train_df, _HEAVY_TAILED_FEATURES, profile.label_cohorts(), 500, log=True
    )
    return bins.selectExpr("feature", "cohort", *_BIN_COLUMNS)


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise every feature per split, counting null, NaN and infinite values separately."""
    return profile.feature_summary(compute_features(Inputs(spark, folder)))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the model features with the label and each other to identify redundant features."""
    return profile.correlations(
        _compute_train_features(spark, folder), ["active", *MODEL_FEATURES]
    )


def split_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure train/test drift in each model feature; validation assumes the drift is small."""
    return profile.split_drift(compute_features(Inputs(spark, folder)))


def single_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's univariate AUC for separating active from inactive repositories."""
    return profile.single_feature_auc(_compute_train_features(spark, folder))


def active_rate_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of active repositories in each decile of each model feature."""
    return profile.active_rate_by_decile(_compute_train_features(spark, folder))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of every feature per split, without sorting."""
    return sketches.approx_feature_quantiles(compute_features(Inputs(spark, folder)))


def approx_commit_members(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each repository's distinct author count using a bounded-size sketch."""
    return sketches.approx_commit_author_counts(Inputs(spark, folder)["commits"])


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find the repositories and authors that account for at least 0.2% of the commit log."""
    return sketches.approx_frequent_values(Inputs(spark, folder)["commits"])


def approx_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute value, null and approximate distinct counts for every column of the three logs."""
    return union_by_name(
        sketches.approx_column_profile(log_df).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, log_df in zip(_LOG_TABLES, Inputs(spark, folder).read(*_LOG_TABLES))
    )


def _compute_train_features(spark: SparkSession, folder: str) -> DataFrame:
    return filter_train_split(compute_features(Inputs(spark, folder)))


def _load_train_with_commit_totals(inputs: Inputs) -> DataFrame:
    train_df, commits = inputs.read("train_repos", "commits")
    return with_commit_metrics(with_repo_url(train_df), commit_totals(commits))
