"""Test batch job outputs, skipping of up-to-date stages and failure recovery."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from repovitals.features.commits import commit_aggregates
from repovitals.functions.times import Recency
from repovitals.model.boosting import QUICK_CONFIG, STARTER_CONFIG
from repovitals.operators.columns import create_literal_df
from repovitals.plans import feature_build, ingest, submission, training
from repovitals.plans.deliveries import IncrementalCommitFeatures
from repovitals.plans.stages import RAN, Stages
from repovitals.queries.sql import load_statement
from repovitals.sources import files
from repovitals.sources.csv import write_csv
from repovitals.sources.inputs import Inputs
from repovitals.sources.keyed_table import KeyedTable
from repovitals.sources.schemas import EXPORT_SCHEMAS
from tests.samples import GOLDEN, EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_folder,
    pairwise_auc,
    collect_rows,
    run_sql,
    write_export,
    write_exports,
)


def make_csv_inputs(spark, source_folder, folder):
    for table in EXPORT_SCHEMAS:
        write_csv(
            Inputs(spark, source_folder)[table].repartition(2),
            str(folder),
            f"{table}.csv",
        )
    return Inputs(spark, str(folder), "csv")


@pytest.fixture(scope="module")
def odd_csv(spark, odd_folder, tmp_path_factory):
    return make_csv_inputs(spark, odd_folder, tmp_path_factory.mktemp("csv"))


def get_executed_steps(outcomes):
    return {name for name, outcome in outcomes.items() if outcome == RAN}


def test_repo_lists_and_metadata_load_from_csv_unchanged(odd_csv, tmp_path):
    repos = [("train", *row) for row in EDGE_CASE_TABLES["train_repos"]]
    repos += [("test", *row, None) for row in EDGE_CASE_TABLES["test_repos"]]
    assert_rows_equal(ingest.load_repo_lists(odd_csv, str(tmp_path)), repos)
    metadata_by_repo = {
        repo_id: fields for repo_id, *fields in EDGE_CASE_TABLES["repo_meta"]
    }
    expected = [(*row, *metadata_by_repo.get(row[1], [None, None])) for row in repos]
    assert_rows_equal(ingest.attach_repo_metadata(odd_csv, str(tmp_path)), expected)


def test_malformed_commits_are_retained_flagged_and_quarantined_unchanged(
    spark, odd_csv, tmp_path
):
    commit_log = ingest.load_commit_log(odd_csv, str(tmp_path))
    malformed_shas = {"c8", "ca", "cb", "cc", "cd"}
    expected = [
        (sha, *fields[1:4], sha in malformed_shas)
        for sha, *fields in EDGE_CASE_TABLES["commits"]
    ]
    assert_rows_equal(commit_log.drop("author_time", "parent", "repo_names"), expected)
    assert commit_log.filter("commit_sha = 'c7'").first().repo_names == [
        "a/b/c",
        "/null",
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine/commit_log")
    assert quarantine.columns == list(EXPORT_SCHEMAS["commits"])
    assert_rows_equal(
        quarantine,
        [row for row in EDGE_CASE_TABLES["commits"] if row[0] in malformed_shas],
    )


@pytest.mark.parametrize(
    ("job", "name", "damaged"),
    [
        (ingest.load_issue_log, "issue_log", {7, 8}),
        (ingest.decode_file_lists, "files", {"1e3", "twin", "slash"}),
        (ingest.decode_star_lists, "stars", {"1e3", "twin", "slash"}),
    ],
)
def test_malformed_issues_files_and_stars_are_quarantined(
    spark, odd_csv, tmp_path, job, name, damaged
):
    job(odd_csv, str(tmp_path))
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine/{name}")
    assert {row[0] for row in quarantine.collect()} == damaged


def test_samples_keep_all_rows_per_commit_and_load_as_commit_input(spark, tmp_path):
    inputs = Inputs(spark, get_data_folder("sf0.01"))
    samples = ingest.sample_commits(inputs, str(tmp_path))
    commit_rows = collect_rows(inputs["commits"])
    for percent in (10, 1):
        paths = {"commits": f"{tmp_path}/commit_sample_{percent}"}
        sample = Inputs(spark, get_data_folder("sf0.01"), paths=paths)["commits"]
        sampled_shas = {row[0] for row in collect_rows(sample)}
        expected_count = len({row[0] for row in commit_rows}) * percent / 100
        assert abs(len(sampled_shas) - expected_count) <= 5 * expected_count**0.5
        assert_rows_equal(
            sample, [row for row in commit_rows if row[0] in sampled_shas]
        )
        assert_rows_equal(
            samples.filter(f"sample_percent = {percent}").drop("sample_percent"), sample
        )


def test_rebuild_overwrites_feature_table(spark, odd_csv, golden_folder, tmp_path):
    feature_build.build_features(odd_csv, str(tmp_path))
    features = feature_build.build_features(Inputs(spark, golden_folder), str(tmp_path))
    assert_matches_sql(features, golden_folder, load_statement("feature_table"))
    assert spark.read.parquet(f"{tmp_path}/features/split=test").count() == 2


def test_features_from_ingested_logs_match_features_from_exports(
    spark, odd_csv, odd_folder, tmp_path
):
    for load in (ingest.load_commit_log, ingest.load_issue_log):
        load(odd_csv, f"{tmp_path}/logs")
    exports_folder = write_exports(
        tmp_path / "in", {**EDGE_CASE_TABLES, "commits": [], "issues": []}
    )
    inputs = Inputs(
        spark, exports_folder, paths=ingest.get_loaded_log_paths(f"{tmp_path}/logs")
    )
    features = feature_build.build_in_stages(inputs, Stages(spark, f"{tmp_path}/work"))
    assert_matches_sql(features, odd_folder, load_statement("feature_table"))


def test_stages_run_only_when_output_is_missing_corrupt_or_stale(spark, tmp_path):
    folder = write_exports(tmp_path / "in", GOLDEN)
    work_folder = tmp_path / "work"

    def build(recency=Recency()):
        stages = Stages(spark, str(work_folder))
        feature_build.build_in_stages(Inputs(spark, folder), stages, recency)
        assert (
            json.loads((work_folder / "last_run.json").read_text()) == stages.outcomes
        )
        return get_executed_steps(stages.outcomes)

    # Corrupt one export so that the first run fails.
    (tmp_path / "in" / "pulls.parquet").write_text("cut off")
    with pytest.raises(Exception, match="pulls.parquet"):
        build()
    write_export(tmp_path / "in" / "pulls.parquet", "pulls", GOLDEN["pulls"])
    assert build() == {"pull_aggregates", "features"}
    assert build() == set()

    next((work_folder / "issue_aggregates").glob("part-*")).write_text("half")
    assert build() == {"issue_aggregates", "features"}
    stored_features = Stages(spark, str(work_folder)).stored("features")
    assert_matches_sql(stored_features, folder, load_statement("feature_table"))
    assert build(Recency(date(2020, 1, 1))) == {
        "file_features",
        "commit_aggregates",
        "features",
    }


def test_up_to_date_build_lists_all_files_in_one_query(spark, odd_folder, tmp_path):
    inputs = Inputs(spark, odd_folder)
    sc = spark.sparkContext
    feature_build.build_in_stages(inputs, Stages(spark, str(tmp_path)))
    sc.setLocalProperty("spark.jobGroup.id", "up to date")
    try:
        features = feature_build.build_in_stages(
            inputs, stages := Stages(spark, str(tmp_path))
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # Adaptive query execution submits a separate job for each side of the shuffle.
    assert 1 <= len(sc.statusTracker().getJobIdsForGroup("up to date")) <= 2
    assert not get_executed_steps(stages.outcomes)
    assert_matches_sql(features, odd_folder, load_statement("feature_table"))


def test_batched_listing_digests_match_per_path_digests(spark, odd_folder, tmp_path):
    file_path = f"{odd_folder}/commits.parquet"
    empty_folder = str(tmp_path)
    paths = [odd_folder, file_path, file_path, empty_folder]
    expected = {path: files.listing_digest(spark, path) for path in paths}
    assert (
        files.compute_listing_digests(spark, paths) == expected
        and len(set(expected.values())) == 3
    )
    assert files.compute_listing_digests(spark, []) == {}


def test_refresh_reports_values_changed_by_new_export(spark, tmp_path, monkeypatch):
    inputs = Inputs(spark, write_exports(tmp_path / "in", GOLDEN))
    feature_build.build_in_stages(inputs, Stages(spark, f"{tmp_path}/work"))
    *other_commits, last_commit = GOLDEN["commits"]
    updated_commits = [*other_commits, (*last_commit[:4], "12345", *last_commit[5:])]
    write_export(tmp_path / "in" / "commits.parquet", "commits", updated_commits)

    stages = Stages(spark, f"{tmp_path}/work")
    changes = feature_build.refresh_features(inputs, stages)
    assert_rows_equal(changes, [("train", "r2", "len_commit_messages", 0.0, 5.0)])
    assert get_executed_steps(stages.outcomes) == {"commit_aggregates", "features"}

    def raise_connection_error(*_):
        raise OSError("lost the connection")

    write_export(tmp_path / "in" / "commits.parquet", "commits", GOLDEN["commits"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(feature_build, "changed_values", raise_connection_error)
        feature_build.refresh_features(inputs, Stages(spark, f"{tmp_path}/work"))
    for expected in ([("train", "r2", "len_commit_messages", 5.0, 0.0)], []):
        assert_rows_equal(
            feature_build.refresh_features(inputs, Stages(spark, stages.folder)),
            expected,
        )


def test_incremental_merge_reads_only_affected_buckets(spark, golden_folder, tmp_path):
    commits = Inputs(spark, golden_folder)["commits"]
    commit_features = IncrementalCommitFeatures(spark, str(tmp_path))
    commit_features.merge(commits, 1)
    # Corrupt the other repositories' aggregate files so that reading them would fail.
    paths = (tmp_path / "authors").rglob("*.parquet")
    unaffected_paths = [
        p
        for p in paths
        if "acme/beta" not in pq.ParquetFile(p).read()["repo_url"].to_pylist()
    ]
    for path in unaffected_paths:
        path.write_text("unreadable")
    assert unaffected_paths and commit_features.merge(
        commits.filter("commit_sha = 'c6'"), 2
    )
    assert (
        commit_features.table().filter("repo_url = 'acme/beta'").first().n_commits == 2
    )


def test_incremental_merge_handles_out_of_order_duplicate_and_interrupted_batches(
    spark, odd_folder, tmp_path, monkeypatch
):
    commits = Inputs(spark, odd_folder)["commits"]
    batches = {
        1: commits.filter("commit_sha <= 'c1'"),
        2: commits.filter("false"),
        3: commits.filter("commit_sha IN ('c2', 'c3')"),
        4: commits.filter("commit_sha > 'c3'"),
    }
    commit_features = IncrementalCommitFeatures(spark, str(tmp_path))
    original_apply = KeyedTable.apply

    def fail_on_features(table, rows, batch):
        if table.keys == ["repo_url"]:
            raise OSError("lost the connection")
        return original_apply(table, rows, batch)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "apply", fail_on_features)
        commit_features.merge(batches[3], 3)
    merge_results = [
        commit_features.merge(batches[batch_id], batch_id)
        for batch_id in (4, 3, 3, 2, 1, 4)
    ]
    assert merge_results == [True, True, False, True, True, False]
    assert_rows_equal(
        commit_features.table().drop("last_batch"), commit_aggregates(commits)
    )
    assert (
        commit_features.table().filter("repo_url = 'acme/delta'").first().last_batch
        == 3
    )
    with pytest.raises(ValueError, match="after 2021-12-01"):
        IncrementalCommitFeatures(spark, str(tmp_path), Recency(days=7)).merge(
            commits, 5
        )


def test_single_file_submission_matches_template(spark, tmp_path):
    rows = [("z", 0.5, "x"), ("007", 0.5, "y"), ("a,b", 0.5, "z")]
    template = create_literal_df(
        spark, "repo_id string, pred double, note string", rows
    )
    predictions = [("007", 1 / 3), ("z", 1.0), ("q", 0.0)]
    scores = create_literal_df(spark, "repo_id string, pred double", predictions)
    submission.write_submission(template, scores, str(tmp_path))
    submission.write_submission(template, scores, str(tmp_path), single_file=True)
    (csv_path,) = (tmp_path / "submission").glob("*.csv")
    assert (
        csv_path.read_text() == f'repo_id,pred,note\nz,1.0,x\n007,{1 / 3},y\n"a,b",,z\n'
    )


def test_pipeline_builds_submission_from_csv_and_skips_completed_stages(
    spark, tmp_path
):
    inputs = make_csv_inputs(spark, get_data_folder("sf0.01"), tmp_path / "in")
    pipeline_args = (inputs, f"{tmp_path}/work", f"{tmp_path}/out")
    settings = replace(QUICK_CONFIG, rounds=3)

    result, outcomes = training.run_pipeline(*pipeline_args, settings)
    assert get_executed_steps(outcomes) == set(outcomes)
    held_out_scores = collect_rows(
        result.scores.filter("split = 'train'").select("active", "pred")
    )
    assert result.auc == pytest.approx(pairwise_auc(held_out_scores))
    submission_rows = collect_rows(submission.read_submission(spark, f"{tmp_path}/out"))
    assert_rows_equal(
        submission_rows,
        result.scores.filter("split = 'test'").select("repo_id", "pred"),
    )

    assert (
        get_executed_steps(training.run_pipeline(*pipeline_args, settings)[1]) == set()
    )
    next((tmp_path / "work" / "scores").rglob("part-*")).write_text("half")
    _, outcomes = training.run_pipeline(*pipeline_args, settings)
    assert get_executed_steps(outcomes) == {"scores", "metrics", "submission"}
    assert_rows_equal(
        submission.read_submission(spark, f"{tmp_path}/out"), submission_rows
    )


def test_starter_baseline_outperforms_star_count_on_held_out_rows(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    settings = replace(STARTER_CONFIG, rounds=10)
    result = training.train_starter_baseline(
        Inputs(spark, folder), str(tmp_path), settings
    )
    from_clause = (
        f"FROM train_repos LEFT JOIN ({load_statement('comma_counts')}) USING (repo_id)"
    )
    _, star_count_scores = run_sql(
        folder, f"SELECT active, coalesce(n_stars, -1) {from_clause}"
    )
    assert result.auc > pairwise_auc(star_count_scores)
    test_scores = result.scores.filter("split = 'test'").select("repo_id", "pred")
    assert_rows_equal(submission.read_submission(spark, str(tmp_path)), test_scores)
