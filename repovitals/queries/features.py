"""Queries for the full feature table and for individual feature groups."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from repovitals.features import commits, metadata, names, trackers
from repovitals.features.names import KEY_COLUMNS
from repovitals.features.repos import load_repos
from repovitals.features.table import compute_features, with_ratios
from repovitals.functions.lists import QUOTED_STRING_PATTERN
from repovitals.model import matrix
from repovitals.operators.columns import map_column
from repovitals.plans.publishing import publish_features
from repovitals.sources.inputs import Inputs
from repovitals.sources.published import PublishedTable
from repovitals.sources.storage import new_scratch_path, store


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish all 32 features for every train and test repository."""
    table = PublishedTable(spark, new_scratch_path(spark, "feature-table"))
    return table.read(publish_features(Inputs(spark, folder), table).number)


def file_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repository's README size, total file size and README size frequency."""
    inputs = Inputs(spark, folder)
    features = metadata.with_file_features(load_repos(inputs), inputs["repo_meta"])
    return features.select(*KEY_COLUMNS, "repo_url", *names.FILE_FEATURES)


def commit_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ten activity and authorship metrics for each repository name in the commit log."""
    aggregates = commits.commit_aggregates(Inputs(spark, folder)["commits"])
    return store(
        aggregates, new_scratch_path(spark, "commit-aggregates"), "commit_aggregates"
    )


def commit_features(spark: SparkSession, folder: str) -> DataFrame:
    """Join the ten commit metrics to each repository by full name, defaulting to zero."""
    inputs = Inputs(spark, folder)
    repos = load_repos(inputs)
    aggregates = commits.commit_aggregates(inputs["commits"], wanted=repos)
    features = commits.with_commit_metrics(repos, aggregates)
    return features.select(*KEY_COLUMNS, "repo_url", *names.COMMIT_FEATURES)


def top_authors_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repository's top two authors, as used for its author share features."""
    return commits.top_authors(Inputs(spark, folder)["commits"])


def issue_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the counts, latest close time and text volume per repository id in the issue log."""
    aggregates = trackers.issue_aggregates(Inputs(spark, folder)["issues"])
    return store(
        aggregates, new_scratch_path(spark, "issue-aggregates"), "issue_aggregates"
    )


def issue_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six issue features for each repository, defaulting to zero if it has no issues."""
    inputs = Inputs(spark, folder)
    aggregates = trackers.issue_aggregates(inputs["issues"])
    features = trackers.with_issue_features(load_repos(inputs), aggregates)
    return features.select(*KEY_COLUMNS, *names.ISSUE_FEATURES)


def log_issue_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Log-transform the heavy-tailed issue count; the result is null if there are no issues."""
    counts = issue_features(spark, folder)
    return counts.selectExpr(*KEY_COLUMNS, "n_issues", "ln(n_issues) AS n_issues_log")


def final_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ten per-repository features that are never imputed: counts, flags and ratios."""
    inputs = Inputs(spark, folder)
    meta, commit_log = inputs.read("repo_meta", "commits")
    repos = metadata.with_counts_and_flags(load_repos(inputs), meta)
    repos = commits.with_commit_metrics(repos, commits.commit_totals(commit_log))
    return with_ratios(repos).select(*KEY_COLUMNS, *names.FINAL_FEATURES)


def model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label and the 25 model features as the finite values passed to the model."""
    return matrix.build_model_matrix(compute_features(Inputs(spark, folder)))


def custom_feature_column(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repository's largest file size with a pandas function; -1 if unparseable."""
    valid_list_regex = re.compile(metadata.FILE_LIST.pattern)
    size_or_string_regex = re.compile(
        rf"""(?:'size'|"size")\s*:\s*(-?\d+)|{QUOTED_STRING_PATTERN}"""
    )

    def get_max_file_size(raw_lists: pd.Series) -> pd.Series:
        valid_lists = raw_lists[raw_lists.str.fullmatch(valid_list_regex)]
        sizes = valid_lists.str.findall(size_or_string_regex).explode().dropna()
        max_sizes = sizes[sizes != ""].astype("int64").groupby(level=0).max()
        return max_sizes.reindex(valid_lists.index, fill_value=0).reindex(
            raw_lists.index, fill_value=-1
        )

    inputs = Inputs(spark, folder)
    meta = inputs["repo_meta"]
    max_size_df = map_column(
        meta, "files", "largest_file", get_max_file_size, "bigint", vectorised=True
    )
    return (
        load_repos(inputs)
        .join(max_size_df, "repo_id", "left")
        .select(*KEY_COLUMNS, "largest_file")
    )
