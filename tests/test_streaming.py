"""Tests that streaming jobs match batch results across restarts and micro-batch replays."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from repovitals.features.repos import load_repos, filter_test_split, filter_train_split
from repovitals.features.trackers import tracker_features
from repovitals.model.boosting import QUICK_CONFIG
from repovitals.model.ensemble import Ensemble
from repovitals.plans.feature_build import build_features
from repovitals.queries.sql import load_statement
from repovitals.sources.csv import write_csv
from repovitals.sources.inputs import Inputs
from repovitals.streaming.commits import (
    CommitAggregates,
    CommitIngest,
    DailyCommits,
    join_commits_to_repos,
)
from repovitals.streaming.feeds import read_file_stream
from repovitals.streaming.scoring import RepoScores
from repovitals.streaming.trackers import TrackerFeatures
from tests.samples import EDGE_CASE_TABLES
from tests.support import assert_matches_sql, assert_rows_equal, run_sql, write_export


@pytest.fixture
def inputs(spark, odd_folder):
    return Inputs(spark, odd_folder)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that writes three input batches, running the job from its checkpoint after each.

    The second batch fails after writing its output, so Spark has to replay it.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("lost the connection")

        return original_foreach_batch(writer, write_and_fail)

    def run_query(start_query, tables):
        streams = [
            read_file_stream(spark, table, f"{tmp_path}/{table}") for table in tables
        ]
        start_query(*streams).awaitTermination()

    def run_batches(start_query, *tables):
        for batch_id in range(3):
            for table in tables:
                write_export(
                    tmp_path / table / f"{batch_id}.parquet",
                    table,
                    EDGE_CASE_TABLES[table][batch_id::3],
                )
            if batch_id == 1:
                expect_failure = pytest.raises(
                    StreamingQueryException, match="lost the connection"
                )
                with monkeypatch.context() as patch, expect_failure:
                    patch.setattr(
                        DataStreamWriter, "foreachBatch", foreach_batch_with_failure
                    )
                    run_query(start_query, tables)
            else:
                run_query(start_query, tables)

    return run_batches


def test_ingest(spark, inputs, deliver, tmp_path):
    job = CommitIngest(spark, f"{tmp_path}/job")
    repos_df = load_repos(inputs)
    deliver(partial(job.start, repos=repos_df), "commits")
    assert_rows_equal(job.table(), join_commits_to_repos(inputs["commits"], repos_df))
    malformed_rows = [
        row
        for row in EDGE_CASE_TABLES["commits"]
        if row[0] in {"c8", "ca", "cb", "cc", "cd"}
    ]
    assert_rows_equal(job.quarantine(), malformed_rows)


def test_commit_aggregates(spark, odd_folder, deliver, tmp_path):
    job = CommitAggregates(spark, f"{tmp_path}/job")
    deliver(job.start, "commits")
    assert_matches_sql(job.table(), odd_folder, load_statement("commit_aggregates"))


def test_csv_stream_with_one_file_per_batch(spark, inputs, odd_folder, tmp_path):
    reordered_df = inputs["commits"].selectExpr(
        "'x' AS extra", *inputs["commits"].columns[::-1]
    )
    folder = write_csv(reordered_df.repartition(3), str(tmp_path), "commits.csv")
    job = CommitAggregates(spark, f"{tmp_path}/job")
    query = job.start(read_file_stream(spark, "commits", folder, files_per_batch=1))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_matches_sql(job.table(), odd_folder, load_statement("commit_aggregates"))


def test_daily_commits(spark, odd_folder, deliver, tmp_path):
    job = DailyCommits(spark, f"{tmp_path}/job")
    deliver(job.start, "commits")

    columns = (
        "author_time::DATE, author_name, coalesce(parents, []), coalesce(names, [])"
    )
    _, commits = run_sql(
        odd_folder, f"SELECT {columns} FROM ({load_statement('typed_commits')})"
    )
    expected = []
    for day in {commit[0] for commit in commits} - {None}:
        _, authors, parents, repo_names = zip(
            *(commit for commit in commits if commit[0] == day)
        )
        n_merges = sum(len(commit_parents) > 1 for commit_parents in parents)
        expected.append(
            (
                day,
                len(authors),
                n_merges,
                len(set(authors)),
                len(set().union(*repo_names)),
            )
        )
    assert_rows_equal(job.table(), expected)


def test_tracker_features(spark, inputs, deliver, tmp_path):
    job = TrackerFeatures(spark, f"{tmp_path}/job")
    deliver(job.start, "issues", "pulls")
    assert_rows_equal(job.table(), tracker_features(*inputs.read("issues", "pulls")))
    pulls_only_df = job.table().filter("repo_id = 'pulls only'")
    assert_rows_equal(
        pulls_only_df, [("pulls only", 0, 0, 0.0, 0.0, 0, 0.0, 1, 0, 0.0)]
    )


def test_scores(spark, inputs, deliver, tmp_path):
    features_df = build_features(inputs, str(tmp_path))
    settings = replace(QUICK_CONFIG, rounds=2, min_rows_per_leaf=1)
    ensemble = Ensemble.fit(filter_train_split(features_df), settings=settings)
    job = RepoScores(spark, f"{tmp_path}/job")
    deliver(partial(job.start, features=features_df, ensemble=ensemble), "test_repos")
    assert_rows_equal(
        job.table(),
        ensemble.predict(filter_test_split(features_df)).select(job.table().columns),
    )
