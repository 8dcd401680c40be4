"""Typed and filtered views of the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repovitals.features import commits, metadata
from repovitals.plans import ingest
from repovitals.sources.inputs import Inputs
from repovitals.sources.storage import new_scratch_path


def decode_file_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per file in each repository, and quarantine malformed file lists."""
    return ingest.decode_file_lists(
        Inputs(spark, folder), new_scratch_path(spark, "file-lists")
    )


def decode_star_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per star of each repository, and quarantine malformed star lists."""
    return ingest.decode_star_lists(
        Inputs(spark, folder), new_scratch_path(spark, "star-lists")
    )


def sample_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Write deterministic 10% and 1% samples of the commit log for faster experiments."""
    return ingest.sample_commits(
        Inputs(spark, folder), new_scratch_path(spark, "commit-samples")
    )


def commit_repo_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per timestamped commit and repository, without the commit message."""
    return commits.commit_links(Inputs(spark, folder)["commits"]).select(
        "commit_sha",
        "repo_url",
        "author_name",
        "author_time",
        "n_repos",
        "n_parents",
        "message_len",
    )


def true_list_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact star and file counts alongside their comma-count approximations."""
    return metadata.list_counts(Inputs(spark, folder)["repo_meta"])


def repos_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join the training repositories to their metadata, including the raw lists."""
    train_df, meta_df = Inputs(spark, folder).read("train_repos", "repo_meta")
    return train_df.join(meta_df, "repo_id")
