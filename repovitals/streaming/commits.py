"""Structured Streaming jobs that process commits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repovitals.analysis.quality import is_malformed
from repovitals.features.commits import join_commit_links, project_commits
from repovitals.features.names import KEY_COLUMNS
from repovitals.functions.times import Recency, utc_day
from repovitals.plans.deliveries import IncrementalCommitFeatures
from repovitals.session import run_concurrently
from repovitals.sources.keyed_table import NUM_BUCKETS, KeyedTable
from repovitals.streaming.feeds import StreamJob, upsert_updates


def join_commits_to_repos(commits: DataFrame, repos: DataFrame) -> DataFrame:
    """Return one row per dated commit, entry in its repository list, and matching repository."""
    columns = ("commit_sha", "author_name", "author_time", "is_merge")
    return join_commit_links(
        commits, columns, repos.select("repo_url", *KEY_COLUMNS)
    ).select(*KEY_COLUMNS, *columns)


class CommitIngest(StreamJob):
    """Append incoming commits to ``matches`` and copy malformed ones to ``quarantine``."""

    def start(self, commits: DataFrame, repos: DataFrame) -> StreamingQuery:
        """Start joining the commit stream to the static repository table."""

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            writes = [
                lambda: self._append(
                    "matches", join_commits_to_repos(batch_df, repos), batch_id
                ),
                lambda: self._append(
                    "quarantine", batch_df.filter(is_malformed("commits")), batch_id
                ),
            ]
            run_concurrently(batch_df.sparkSession, writes)

        return self._launch(commits.writeStream.foreachBatch(ingest_batch))

    def table(self) -> DataFrame:
        return self._appended("matches")

    def quarantine(self) -> DataFrame:
        """Return the raw rows that contain an unparseable value."""
        return self._appended("quarantine")


class CommitAggregates(StreamJob):
    """Incrementally maintain the ten commit features per repository, including author shares."""

    def start(
        self,
        commits: DataFrame,
        recency: Recency = Recency(),
        buckets: int = NUM_BUCKETS,
    ) -> StreamingQuery:
        """Start merging each micro-batch into :class:`IncrementalCommitFeatures`."""
        features = IncrementalCommitFeatures(self.spark, self.folder, recency, buckets)
        return self._launch(commits.writeStream.foreachBatch(features.merge))

    def table(self) -> DataFrame:
        return (
            IncrementalCommitFeatures(self.spark, self.folder)
            .table()
            .drop("last_batch")
        )


class DailyCommits(StreamJob):
    """Compute commit and merge counts and exact distinct author and repository counts per UTC day.

    The state store holds one small entry per day, per (day, author) and per (day, repository), so
    a busy day is spread across all tasks and a micro-batch updates only its own keys. Each key
    first seen in the current micro-batch increments its day's stored distinct count.
    """

    def start(self, commits: DataFrame) -> StreamingQuery:
        """Start aggregating the commit stream. Late rows update the days they belong to."""
        # In a stream, current_timestamp() identifies the micro-batch and is stable across replays.
        counts_df = (
            self._entries(commits)
            .withColumn("seen", F.current_timestamp())
            .groupBy("commit_day", "kind", "name")
            .agg(
                F.expr("count(*) AS n_commits"),
                F.expr("count_if(is_merge) AS n_merge"),
                F.expr("min(seen) = max(seen) AS is_new"),
            )
        )
        return self._launch(
            counts_df.writeStream.outputMode("update").foreachBatch(self._update)
        )

    def table(self) -> DataFrame:
        return self._days().read()

    def _days(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/days", ["commit_day"], buckets=1)

    @staticmethod
    def _entries(commits: DataFrame) -> DataFrame:
        keys_expr = """concat(
            array(
                struct('day' AS kind, string(NULL) AS name),
                struct('author' AS kind, author_name AS name)),
            transform(
                coalesce(repo_names, array()),
                repo -> struct('repo' AS kind, repo AS name)))"""
        dated_df = project_commits(commits).withColumn(
            "commit_day", utc_day("author_time")
        )
        return dated_df.selectExpr(
            "commit_day",
            "is_merge",
            f"inline(if(commit_day IS NULL, NULL, {keys_expr}))",
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_table = self._days()
        updates_df = batch_df.groupBy("commit_day").agg(
            F.expr("max(n_commits) FILTER (WHERE kind = 'day') AS n_commits"),
            F.expr("max(n_merge) FILTER (WHERE kind = 'day') AS n_merge"),
            F.expr("count_if(is_new AND kind = 'author') AS n_authors"),
            F.expr("count_if(is_new AND kind = 'repo') AS n_repos"),
        )
        if not daily_table.is_new():
            existing_df = daily_table.read().selectExpr(
                "commit_day", "n_authors AS authors", "n_repos AS repos"
            )
            updates_df = updates_df.join(existing_df, "commit_day", "left").selectExpr(
                "commit_day",
                "n_commits",
                "n_merge",
                "n_authors + coalesce(authors, 0) AS n_authors",
                "n_repos + coalesce(repos, 0) AS n_repos",
            )
        upsert_updates(daily_table, updates_df, batch_id)
