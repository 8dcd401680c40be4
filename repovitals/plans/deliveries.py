"""Commit features updated incrementally from batches, without rescanning the commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repovitals.features.commits import (
    AUTHOR_GROUP_KEYS,
    commit_totals,
    merge_totals_exprs,
    rollup_author_totals,
)
from repovitals.functions.times import Recency
from repovitals.sources import files
from repovitals.sources.keyed_table import NUM_BUCKETS, KeyedTable
from repovitals.sources.storage import scratch_table


class IncrementalCommitFeatures:
    """Maintains the ten commit features per repository over all batches merged into ``folder``.

    Member counts and author shares cannot be updated from the features alone, so totals per
    repository and author are stored alongside them. Each batch adds to those totals and upserts
    the features of the affected repositories, reading only the ``buckets`` that contain them.
    Batches may arrive in any order, but must all be merged with the same ``recency``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recency: Recency = Recency(),
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.recency = recency
        self._last_batch = F.max("last_batch")
        merge_exprs = [*merge_totals_exprs(), self._last_batch.alias("last_batch")]
        self._authors = KeyedTable(
            spark, f"{folder}/authors", AUTHOR_GROUP_KEYS, merge_exprs, buckets=buckets
        )
        self._repos = KeyedTable(
            spark, f"{folder}/repos", ["repo_url"], buckets=buckets
        )

    def merge(self, commits_df: DataFrame, batch_id: int) -> bool:
        """Merge a batch of commits; return False if ``batch_id`` has already been merged.

        To resume an interrupted merge, call this again with the same batch.
        """
        if self._repos.has(batch_id):
            return False
        self._keep_to_one_recency()
        totals_df = commit_totals(commits_df, AUTHOR_GROUP_KEYS, self.recency)
        delta_df = self._authors.apply(
            totals_df.withColumn("last_batch", F.lit(batch_id)), batch_id
        )
        # Materialise for accurate size statistics, so Spark broadcasts the URLs or splits skewed tasks.
        repo_urls_df = scratch_table(delta_df.select("repo_url").distinct())
        affected_totals_df = self._authors.read(
            lambda df: df.join(repo_urls_df, "repo_url", "left_semi"),
            self._authors.buckets_of(repo_urls_df),
        )
        self._repos.apply(
            rollup_author_totals(affected_totals_df, last_batch=self._last_batch),
            batch_id,
        )
        return True

    def table(self) -> DataFrame:
        """Return the features per ``repo_url``; ``last_batch`` is the highest contributing batch id."""
        return self._repos.read()

    def _keep_to_one_recency(self) -> None:
        path = f"{self.folder}/recent_after.json"
        start = self.recency.start.isoformat()
        stored_start = files.read_json(self.spark, path)
        if stored_start is None:
            files.write_json(self.spark, path, start)
        elif stored_start != start:
            raise ValueError(
                f"in {self.folder}, recent means after {stored_start}, not after {start}"
            )
