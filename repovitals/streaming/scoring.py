"""Streaming job that scores incoming repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from repovitals.features.repos import filter_test_split, with_repo_url
from repovitals.model.ensemble import Ensemble
from repovitals.streaming.feeds import StreamJob


class RepoScores(StreamJob):
    """Append a score for each incoming repository to the ``scores`` table."""

    def start(
        self, repos: DataFrame, features: DataFrame, ensemble: Ensemble
    ) -> StreamingQuery:
        """Score a stream of repositories using the test split of a stored feature table.

        A repository with no matching feature row is scored with all features null.
        """
        test_features = filter_test_split(features).drop("repo_url")

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Semi-join first: the left join alone would shuffle the whole table every micro-batch.
            batch_features = test_features.join(batch_df, "repo_id", "left_semi")
            scores = ensemble.predict(
                with_repo_url(batch_df).join(batch_features, "repo_id", "left")
            )
            self._append(
                "scores", scores.select("repo_id", "repo_url", "pred"), batch_id
            )

        return self._launch(repos.writeStream.foreachBatch(score_batch))

    def table(self) -> DataFrame:
        return self._appended("scores")
