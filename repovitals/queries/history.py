"""Queries for activity over time and relationships between repositories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repovitals.analysis import activity, lineage
from repovitals.features.commits import with_commit_features_as_of
from repovitals.features.names import COMMIT_FEATURES, KEY_COLUMNS
from repovitals.features.repos import load_repos
from repovitals.model.boosting import QUICK_CONFIG
from repovitals.plans.backtest import backtest
from repovitals.sources.inputs import Inputs
from repovitals.sources.storage import new_scratch_path

QUARTER_START_DATES = (
    *(date(2021, month, 1) for month in (1, 4, 7, 10)),
    date(2022, 1, 1),
)


def commit_features_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time commit features at the start of five quarters, for backtesting."""
    inputs = Inputs(spark, folder)
    features = with_commit_features_as_of(
        load_repos(inputs), inputs["commits"], QUARTER_START_DATES
    )
    return features.select(*KEY_COLUMNS, "as_of", *COMMIT_FEATURES)


def backtest_activity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest commit activity forecasts for three quarters, training each on earlier quarters."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "backtest")
    repos = load_repos(inputs)
    commits = inputs["commits"]
    return backtest(repos, commits, QUARTER_START_DATES, output, QUICK_CONFIG).forecasts


def commit_sample_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare commit features from a 10% sample with those from the full log."""
    inputs = Inputs(spark, folder)
    return activity.compare_sampled_features(load_repos(inputs), inputs["commits"])


def recent_activity_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count commits, authors, stars and closed issues in the last week, month, quarter and year."""
    inputs = Inputs(spark, folder)
    event_dfs = inputs.read("repo_meta", "commits", "issues")
    return activity.recent_activity(load_repos(inputs), *event_dfs)


def monthly_repo_activity(spark: SparkSession, folder: str) -> DataFrame:
    """List each repository's active months and the inactivity gap before each one."""
    inputs = Inputs(spark, folder)
    event_dfs = inputs.read("repo_meta", "commits", "issues")
    return activity.monthly_activity(load_repos(inputs), *event_dfs)


def owner_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate repositories, labels, commits, authors, issues and pull requests by owner."""
    inputs = Inputs(spark, folder)
    return activity.owner_activity(
        load_repos(inputs), *inputs.read("commits", "issues", "pulls")
    )


def shared_commit_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of listed repositories that share commits, with their history similarity."""
    inputs = Inputs(spark, folder)
    return lineage.shared_commit_pairs(load_repos(inputs), inputs["commits"])


def fork_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group repositories connected by shared commits and flag groups that span train and test."""
    inputs = Inputs(spark, folder)
    return lineage.fork_families(load_repos(inputs), inputs["commits"])


def commit_history_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Traverse first-parent chains to measure the export's history depth and find gaps."""
    return lineage.first_parent_depth(Inputs(spark, folder)["commits"])
