"""Streaming job that aggregates issue and pull request features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from repovitals.features.trackers import tracker_features
from repovitals.sources.keyed_table import KeyedTable
from repovitals.streaming.feeds import StreamJob, upsert_updates


class TrackerFeatures(StreamJob):
    """Incrementally update the nine issue and pull request features of each repository.

    Both streams feed a single stateful aggregation that stores six numbers per repository. Each
    micro-batch upserts only the rows that changed.
    """

    def start(self, issues: DataFrame, pulls: DataFrame) -> StreamingQuery:
        """Start the streaming query over the issue and pull request streams."""
        writer = tracker_features(issues, pulls).writeStream.outputMode("update")
        return self._launch(
            writer.foreachBatch(partial(upsert_updates, self._features()))
        )

    def table(self) -> DataFrame:
        return self._features().read()

    def _features(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/tracker_features", ["repo_id"])
