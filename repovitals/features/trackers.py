"""Backlog features from the issue and pull request logs.

Rows are not deduplicated. Only the exact state ``open`` counts as open; any other state,
including null, counts as closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.features.names import ISSUE_FEATURES, PULL_FEATURES
from repovitals.functions.times import epoch_or_zero, iso_time
from repovitals.operators.columns import union_by_name, fill_nulls_with_zero

# Added to the denominator of the open ratio, so the ratio is 0 when there are no pull requests.
PULL_SMOOTHING = 0.01


def project_issues(issues: DataFrame) -> DataFrame:
    """Project raw or loaded issues to open flag, close time (null if open) and body length."""
    is_open = _is_open()
    closed_time = (
        iso_time(F.col("closed_at"))
        if "closed_at" in issues.columns
        else F.col("closed_time")
    )
    return issues.select(
        "repo_id",
        is_open.alias("issue_is_open"),
        F.when(~is_open, closed_time).alias("closed_time"),
        F.expr("length(body) AS body_len"),
    )


def issue_aggregates(issues: DataFrame) -> DataFrame:
    """Aggregate issue counts, latest close time and total body length by ``repo_id``."""
    return project_issues(issues).groupBy("repo_id").agg(*_issue_total_exprs())


def pull_aggregates(pulls: DataFrame) -> DataFrame:
    """Count total and open pull requests by ``repo_id``."""
    return _project_pulls(pulls).groupBy("repo_id").agg(*_pull_total_exprs())


def with_issue_features(repos: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Left join :func:`issue_aggregates` and add their two ratios; all default to 0."""
    return _join_aggregates(repos, aggregates).withColumns(_issue_ratio_exprs())


def with_pull_features(repos: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Left join :func:`pull_aggregates` and add the smoothed open ratio; all default to 0."""
    return _join_aggregates(repos, aggregates).withColumns(_pull_ratio_exprs())


def tracker_features(issues: DataFrame, pulls: DataFrame) -> DataFrame:
    """Compute the issue and pull request features for each ``repo_id`` in either log.

    Uses a single aggregation and no join, so it supports both batch and streaming DataFrames.
    """
    combined_df = union_by_name([project_issues(issues), _project_pulls(pulls)]).filter(
        "repo_id IS NOT NULL"
    )
    totals = combined_df.groupBy("repo_id").agg(
        *_issue_total_exprs(), *_pull_total_exprs()
    )
    features = totals.withColumns({**_issue_ratio_exprs(), **_pull_ratio_exprs()})
    return features.select("repo_id", *ISSUE_FEATURES, *PULL_FEATURES)


def _is_open() -> Column:
    return F.expr("state <=> 'open'")


def _project_pulls(pulls: DataFrame) -> DataFrame:
    return pulls.select("repo_id", _is_open().alias("pull_is_open"))


def _issue_total_exprs() -> list[Column]:
    return [
        F.expr("count(issue_is_open) AS n_issues"),
        F.expr("count_if(issue_is_open) AS n_open_issues"),
        epoch_or_zero(F.max("closed_time")).alias("latest_closed_issue"),
        F.expr("coalesce(sum(body_len), 0) AS issue_message_len"),
    ]


def _pull_total_exprs() -> list[Column]:
    return [
        F.expr("count(pull_is_open) AS n_pulls"),
        F.expr("count_if(pull_is_open) AS n_open_pulls"),
    ]


def _issue_ratio_exprs() -> dict[str, Column]:
    return {
        "issue_open_ratio": F.expr("n_open_issues / greatest(n_issues, 1)"),
        "ave_issue_body_len": F.expr("issue_message_len / greatest(n_issues, 1)"),
    }


def _pull_ratio_exprs() -> dict[str, Column]:
    return {
        "pull_open_ratio": F.expr(
            f"n_open_pulls / (n_pulls + double({PULL_SMOOTHING}))"
        )
    }


def _join_aggregates(repos: DataFrame, aggregates: DataFrame) -> DataFrame:
    metric_cols = [name for name in aggregates.columns if name != "repo_id"]
    return fill_nulls_with_zero(repos.join(aggregates, "repo_id", "left"), metric_cols)
