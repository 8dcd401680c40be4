"""Build the feature table: 32 features for every train and test repository."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.features.commits import commit_aggregates, with_commit_metrics
from repovitals.features.metadata import with_comma_counts, with_metadata_features
from repovitals.features.names import (
    ALL_FEATURES,
    KEY_COLUMNS,
    STARTER_FEATURES,
    TABLE_COLUMNS,
)
from repovitals.features.repos import load_repos
from repovitals.features.trackers import (
    issue_aggregates,
    pull_aggregates,
    with_issue_features,
    with_pull_features,
)
from repovitals.functions.scalars import ieee_divide
from repovitals.functions.times import Recency
from repovitals.operators.skew import find_hot_keys
from repovitals.session import run_concurrently
from repovitals.sources import files
from repovitals.sources.bucketed import BucketSpec
from repovitals.sources.inputs import Inputs
from repovitals.sources.storage import scratch_table

# Numerator and denominator of each ratio. star_file_ratio is files per star, despite its name.
_RATIOS = {
    "star_file_ratio": ("n_files", "n_stars"),
    "file_par_commit": ("n_files", "n_commits"),
    "star_par_commit": ("n_stars", "n_commits"),
    "author_timezonedelta_ave": ("author_timezonedelta", "n_commits"),
}


class AggregationStep(NamedTuple):
    """A step that aggregates one or more exports into a table with join key ``key``."""

    name: str
    tables: tuple[str, ...]
    compute: Callable[[], DataFrame]
    settings: Recency | None = None
    key: str = "repo_id"


def build_aggregation_steps(
    inputs: Inputs, recency: Recency = Recency()
) -> list[AggregationStep]:
    """Return the four independent build steps, in :func:`assemble_features` argument order."""

    def compute_metadata_features() -> DataFrame:
        return with_metadata_features(load_repos(inputs), inputs["repo_meta"], recency)

    def compute_commit_aggregates() -> DataFrame:
        return commit_aggregates(inputs.log("commits"), recency, load_repos(inputs))

    repo_tables = ("train_repos", "test_repos")
    return [
        AggregationStep(
            "file_features",
            (*repo_tables, "repo_meta"),
            compute_metadata_features,
            recency,
        ),
        AggregationStep(
            "commit_aggregates",
            (*repo_tables, "commits"),
            compute_commit_aggregates,
            recency,
            "repo_url",
        ),
        AggregationStep(
            "issue_aggregates",
            ("issues",),
            lambda: issue_aggregates(inputs.log("issues")),
        ),
        AggregationStep(
            "pull_aggregates", ("pulls",), lambda: pull_aggregates(inputs["pulls"])
        ),
    ]


def id_buckets(inputs: Inputs) -> BucketSpec | None:
    """Return the bucket spec for the steps joined on ``repo_id``, based on their input size."""
    tables = {
        table
        for step in build_aggregation_steps(inputs)
        if step.key == "repo_id"
        for table in step.tables
    }
    total_bytes = sum(
        files.get_total_size(inputs.spark, inputs.paths[table])
        for table in sorted(tables)
    )
    return BucketSpec.in_session(inputs.spark, "repo_id", total_bytes)


def compute_features(inputs: Inputs, recency: Recency = Recency()) -> DataFrame:
    """Compute the feature table from the exports; the commit and issue logs may be raw or loaded.

    The aggregations run concurrently and are materialized to scratch tables, so no export is
    parsed twice, even if the result is reused or executors are lost later.
    """
    buckets = id_buckets(inputs)
    tasks = [
        partial(_materialize_step, step, buckets)
        for step in build_aggregation_steps(inputs, recency)
    ]
    return assemble_features(*run_concurrently(inputs.spark, tasks))


def assemble_features(
    repos: DataFrame,
    commit_aggs: DataFrame,
    issue_aggs: DataFrame,
    pull_aggs: DataFrame,
) -> DataFrame:
    """Join the three log aggregates to ``repos``, which must already have its metadata features.

    The two ``repo_id`` joins run first and avoid a shuffle if their tables are bucketed the same
    way. Hot keys are detected before any join, so skew detection only scans ``repos``.
    """
    hot_keys = find_hot_keys(repos, "repo_url")
    repos = with_issue_features(repos, issue_aggs)
    repos = with_pull_features(repos, pull_aggs)
    repos = with_commit_metrics(repos, commit_aggs, hot_keys)
    return with_ratios(repos).selectExpr(*TABLE_COLUMNS)


def with_ratios(features: DataFrame) -> DataFrame:
    """Add the four ratios. Division by zero gives infinity or NaN, which the model learns from."""
    return features.withColumns({name: _ratio(name) for name in _RATIOS})


def build_starter_features(repos: DataFrame, meta: DataFrame) -> DataFrame:
    """Build the three starter model features, which require no logs or list parsing."""
    counts = with_comma_counts(repos, meta)
    features = counts.withColumn("star_file_ratio", _ratio("star_file_ratio"))
    return features.select(*repos.columns, *STARTER_FEATURES)


def changed_values(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two feature tables, returning one row per repository and changed feature.

    The comparison is null-safe and NaN equals NaN. A repository missing from one table has nulls
    on that side.
    """
    feature_array = f"array({', '.join(f'double({name})' for name in ALL_FEATURES)})"
    joined_df = old_df.selectExpr(*KEY_COLUMNS, f"{feature_array} AS old").join(
        new_df.selectExpr(*KEY_COLUMNS, f"{feature_array} AS new"),
        list(KEY_COLUMNS),
        "full",
    )
    stack_args = ", ".join(
        f"'{name}', old[{i}], new[{i}]" for i, name in enumerate(ALL_FEATURES)
    )
    unpivot_expr = (
        f"stack({len(ALL_FEATURES)}, {stack_args}) AS (feature, old_value, new_value)"
    )
    changed_df = joined_df.filter("old IS DISTINCT FROM new").selectExpr(
        *KEY_COLUMNS, unpivot_expr
    )
    return changed_df.filter("old_value IS DISTINCT FROM new_value")


def _materialize_step(step: AggregationStep, buckets: BucketSpec | None) -> DataFrame:
    return scratch_table(step.compute(), buckets if step.key == "repo_id" else None)


def _ratio(name: str) -> Column:
    numerator, denominator = _RATIOS[name]
    return ieee_divide(F.col(numerator), F.col(denominator))
