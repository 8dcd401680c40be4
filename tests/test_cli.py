"""Test the command-line interface."""

from __future__ import annotations

import pytest

from repovitals import cli
from repovitals.model.ensemble import Ensemble
from repovitals.sources.published import PublishedTable
from tests.samples import GOLDEN
from tests.support import get_data_folder, write_export


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda master, settings: spark)

    def run(command_line):
        cli.main(command_line.split())
        return capsys.readouterr().out

    return run


def test_list_shows_every_query_with_description(command):
    lines = command("list").splitlines()
    assert len(lines) == len(cli.QUERIES) and all(line.endswith(".") for line in lines)


def test_query_prints_and_writes_result(spark, command, golden_folder, tmp_path):
    assert "n_repos" in command(
        f"query label_balance --input {golden_folder} --output {tmp_path}"
    )
    assert spark.read.parquet(f"{tmp_path}/label_balance").count() == 2


def test_run_then_score_and_tune(spark, command, tmp_path):
    path_args = f"--work {tmp_path}/work --output {tmp_path}/out"
    model_args = "--rounds 2 --folds 2 --min-rows-per-leaf 5"
    feature_args = "--features n_recent_stars last_commit_date"
    command(
        f"run --input {get_data_folder('sf0.001')} {path_args} {model_args} {feature_args} --single-file"
    )
    assert Ensemble.load(spark, f"{tmp_path}/work/models").features == tuple(
        feature_args.split()[1:]
    )
    command(f"score {path_args}")
    command(f"query cross_validation_report {path_args}")
    pooled_metrics = spark.read.parquet(
        f"{tmp_path}/out/cross_validation_report"
    ).filter("fold = -1")
    assert (
        pooled_metrics.first().auc
        == spark.read.parquet(f"{tmp_path}/work/metrics").first().auc
    )
    for name in ("importance_ranking", "worst_predictions"):
        assert "last_commit_date" in command(f"query {name} --work {tmp_path}/work")
    assert "true" in command(f"tune {path_args} {model_args} --trials 2")
    scores = spark.read.parquet(f"{tmp_path}/out/test_scores")
    assert scores.columns == ["repo_id", "pred_0", "pred_1", "pred"]
    (submission_file,) = (tmp_path / "out" / "submission").glob("*.csv")
    assert len(submission_file.read_text().splitlines()) == scores.count() + 1


def test_search_then_explain_publish_and_roll_back(spark, command, tmp_path):
    input_args = f"--input {get_data_folder('sf0.001')}"
    work_args = f"--work {tmp_path}/work"
    model_args = "--rounds 2 --folds 2 --partitions 1 --stop-tolerance 0.0"
    assert "true" in command(
        f"search {input_args} {work_args} --output {tmp_path}/out {model_args} --trials 2"
    )
    assert "contributions" in command(f"query explain_predictions {work_args}")
    table = PublishedTable(spark, f"{tmp_path}/table")
    command(f"publish {input_args} {work_args} --output {table.folder}")
    command(
        f"publish {input_args} {work_args} --output {table.folder} --models {tmp_path}/work/models"
    )
    assert "pred" in table.read().columns
    command(f"rollback 1 --output {table.folder}")
    assert table.numbers() == [1, 2, 3] and "pred" not in table.read().columns


def test_load_reads_single_file_in_splits(spark, command, tmp_path):
    header = "issue_id,repo_id,state,closed_at,body"
    (tmp_path / "issues.csv").write_text(f'{header}\n1,a,,,"\n"\n2,b,,,\n')
    command(
        f"load issues --input {tmp_path} --format csv --output {tmp_path} --part-bytes 9"
    )
    loaded_df = spark.read.parquet(f"{tmp_path}/issue_log").select(
        "issue_id", "start_byte"
    )
    assert sorted(loaded_df.collect()) == [(1, 38), (2, 48)]


def test_merge_and_stream_share_input_layout(command, tmp_path):
    write_export(
        tmp_path / "commits.parquet" / "monday.parquet", "commits", GOLDEN["commits"]
    )
    merge_command = f"merge --input {tmp_path} --output {tmp_path}/ledger --batch 1"
    assert "is merged" in command(merge_command)
    assert "before" in command(merge_command)
    assert "ghost/x" in command(
        f"stream commits --input {tmp_path} --output {tmp_path}/stream"
    )


def test_refresh_reports_features_changed_by_as_of_date(
    command, golden_folder, tmp_path
):
    path_args = f"--input {golden_folder} --work {tmp_path}"
    command(f"build {path_args}")
    changes = command(f"refresh {path_args} --as-of 2021-06-15")
    assert "n_recent_commits" in changes and "n_merge" not in changes


def test_invalid_export_exits_with_clear_error(command, golden_folder, tmp_path):
    wrong_table_args = (
        f"--input {golden_folder} --table issues={golden_folder}/pulls.parquet"
    )
    with pytest.raises(SystemExit, match="error: issues lacks the required columns"):
        command(f"validate {wrong_table_args} --output {tmp_path}")
    with pytest.raises(SystemExit, match="error: .*csv does not exist"):
        command(f"build --input {golden_folder} --format csv --work {tmp_path}")
