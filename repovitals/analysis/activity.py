"""Commits, stars and closed issues over time, per repository and per owner."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repovitals.features.commits import (
    commit_links,
    join_commit_links,
    with_commit_metrics,
)
from repovitals.features.metadata import star_events
from repovitals.features.names import KEY_COLUMNS
from repovitals.features.trackers import project_issues
from repovitals.functions.hashing import in_sample
from repovitals.functions.times import Recency, epoch_or_zero, utc_month
from repovitals.operators.columns import union_by_name, fill_nulls_with_zero
from repovitals.operators.skew import skew_join

WINDOW_DAYS = (7, 31, 92, 365)


def recent_activity(
    repos: DataFrame,
    meta: DataFrame,
    commits: DataFrame,
    issues: DataFrame,
    window_days: Sequence[int] = WINDOW_DAYS,
    as_of: date = Recency.as_of,
) -> DataFrame:
    """Count commits, distinct authors, stars and closed issues per repository and time window.

    All windows are aggregated as columns in a single pass, then unpivoted to rows at the end.
    """
    windows = {days: Recency(as_of, days) for days in window_days}
    longest_window = windows[max(windows)]

    def count_per_window(name: str, timestamp: Column) -> list[Column]:
        return [
            F.count_if(w.covers(timestamp)).alias(f"{name}_{d}")
            for d, w in windows.items()
        ]

    author_time = F.col("author_time")
    # Valid date strings sort chronologically, so this filter can be pushed down to the scan.
    commit_counts = (
        commit_links(
            commits.filter(F.col("author_date") >= longest_window.start.isoformat())
        )
        .groupBy("repo_url", "author_name")
        .agg(*count_per_window("commits", author_time))
        .groupBy("repo_url")
        .agg(
            *(F.expr(f"sum(commits_{days}) AS commits_{days}") for days in windows),
            *(
                F.expr(f"count_if(commits_{days} > 0) AS authors_{days}")
                for days in windows
            ),
        )
    )
    event_counts = (
        _star_and_issue_close_events(meta, issues)
        .groupBy("repo_id")
        .agg(
            *count_per_window("stars", F.col("starred_at")),
            *count_per_window("closed", F.col("closed_time")),
        )
    )
    wide_df = with_commit_metrics(repos, commit_counts).join(
        event_counts, "repo_id", "left"
    )
    window_structs = ", ".join(f"""struct({days} AS window_days,
            commits_{days} AS commit_count,
            authors_{days} AS author_count,
            coalesce(stars_{days}, 0) AS star_count,
            coalesce(closed_{days}, 0) AS closed_issue_count)""" for days in windows)
    return wide_df.selectExpr(*KEY_COLUMNS, f"inline(array({window_structs}))")


def monthly_activity(
    repos: DataFrame, meta: DataFrame, commits: DataFrame, issues: DataFrame
) -> DataFrame:
    """Count events and preceding idle months for each repository and UTC month with activity."""
    commit_counts = (
        commit_links(commits)
        .groupBy("repo_url", utc_month("author_time").alias("month_start"))
        .agg(F.expr("count(*) AS commit_count"))
    )
    event_counts = (
        _star_and_issue_close_events(meta, issues)
        .groupBy(
            "repo_id",
            utc_month(F.coalesce("starred_at", "closed_time")).alias("month_start"),
        )
        .agg(
            F.expr("count(starred_at) AS star_count"),
            F.expr("count(closed_time) AS closed_issue_count"),
        )
        .filter("star_count + closed_issue_count > 0")
    )
    counts = union_by_name(
        [
            skew_join(repos, commit_counts, "repo_url", "inner"),
            repos.join(event_counts, "repo_id"),
        ]
    )
    count_cols = ("commit_count", "star_count", "closed_issue_count")
    # At most two rows remain per repository and month, so the aggregation and the window function
    # can share one shuffle.
    monthly_df = (
        counts.repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS, "month_start")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
    )
    month_index = F.expr("year(month_start) * 12 + month(month_start)")
    prev_index = F.lag(month_index).over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("month_start")
    )
    return monthly_df.withColumn("idle_months", month_index - prev_index - 1)


def owner_activity(
    repos: DataFrame, commits: DataFrame, issues: DataFrame, pulls: DataFrame
) -> DataFrame:
    """Count repositories, labels, distinct commits and authors, issues and pull requests per owner.

    A commit shared by several of an owner's repositories is counted once.
    """
    owned_repos = repos.filter("owner IS NOT NULL")
    repo_counts = owned_repos.groupBy("owner").agg(
        F.expr("count(*) AS owner_cnt"),
        F.expr("count_if(split = 'train') AS n_train"),
        F.expr("count_if(active) AS n_active"),
    )

    repo_owners = owned_repos.select("repo_url", "owner").distinct()
    commit_stats = (
        join_commit_links(
            commits, ["commit_sha", "author_name", "author_time"], repo_owners
        )
        .groupBy("owner")
        .agg(
            F.expr("count(DISTINCT commit_sha) AS n_distinct_commits"),
            F.expr(
                "count(DISTINCT author_name) + max(int(author_name IS NULL)) AS n_authors"
            ),
            epoch_or_zero(F.max("author_time")).alias("last_commit_date"),
        )
    )

    tracker_dfs = [
        issues.selectExpr("repo_id", "1 AS issue"),
        pulls.selectExpr("repo_id", "1 AS pull"),
    ]
    tracker_counts = (
        union_by_name(tracker_dfs)
        .groupBy("repo_id")
        .agg(F.expr("count(issue) AS issues"), F.expr("count(pull) AS pulls"))
        .join(owned_repos.select("repo_id", "owner").distinct(), "repo_id")
        .groupBy("owner")
        .agg(F.expr("sum(issues) AS n_issues"), F.expr("sum(pulls) AS n_pulls"))
    )
    joined_df = repo_counts.join(commit_stats, "owner", "left").join(
        tracker_counts, "owner", "left"
    )
    return fill_nulls_with_zero(
        joined_df, [*commit_stats.columns[1:], *tracker_counts.columns[1:]]
    )


def compare_sampled_features(
    repos: DataFrame, commits: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Compute three commit features on the full log and on a sample (unscaled) in a single pass."""
    links = commit_links(commits).withColumn(
        "sampled", in_sample("commit_sha", fraction, seed)
    )
    conditions_by_prefix = {"": "true", "sample_": "sampled"}
    author_aggs, repo_aggs = [], []
    for prefix, condition in conditions_by_prefix.items():
        author_aggs += [
            F.expr(f"count_if({condition}) AS {prefix}commits"),
            F.expr(f"max(author_time) FILTER (WHERE {condition}) AS {prefix}latest"),
        ]
        repo_aggs += [
            F.expr(f"sum({prefix}commits) AS {prefix}n_commits"),
            F.expr(f"count_if({prefix}commits > 0) AS {prefix}n_commit_members"),
            epoch_or_zero(F.max(f"{prefix}latest")).alias(f"{prefix}last_commit_date"),
        ]
    author_metrics = links.groupBy("repo_url", "author_name").agg(*author_aggs)
    repo_metrics = author_metrics.groupBy("repo_url").agg(*repo_aggs)
    return with_commit_metrics(repos, repo_metrics).select(
        *KEY_COLUMNS, *repo_metrics.columns[1:]
    )


def _star_and_issue_close_events(meta: DataFrame, issues: DataFrame) -> DataFrame:
    stars = star_events(meta).select("repo_id", "starred_at")
    return union_by_name(
        [stars, project_issues(issues).select("repo_id", "closed_time")]
    )
