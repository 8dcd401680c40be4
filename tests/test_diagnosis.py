"""Test backtesting and diagnostic reports for saved runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.ml.classification import GBTClassifier

from repovitals.features.repos import load_repos
from repovitals.model.boosting import QUICK_CONFIG, STARTER_CONFIG
from repovitals.model.ensemble import Ensemble
from repovitals.plans.backtest import backtest
from repovitals.plans.diagnosis import diagnose
from repovitals.plans.training import train_starter_baseline
from repovitals.queries.history import QUARTER_START_DATES
from repovitals.queries.sql import load_statement
from repovitals.sources.inputs import Inputs
from tests.support import (
    assert_rows_equal,
    get_data_folder,
    pairwise_auc,
    run_sql,
    trapezoid_area,
)


def test_diagnoses_saved_run_without_refitting_or_modifying_it(
    spark, tmp_path, monkeypatch
):
    work_dir = tmp_path / "work"
    config = replace(STARTER_CONFIG, rounds=6)
    run = train_starter_baseline(
        Inputs(spark, get_data_folder("sf0.01")), str(work_dir), config
    )
    original_mtimes = {path: path.stat().st_mtime_ns for path in work_dir.rglob("*")}
    monkeypatch.setattr(GBTClassifier, "fit", None)
    rows = diagnose(spark, str(work_dir), f"{tmp_path}/reports").collect()
    assert {
        path: path.stat().st_mtime_ns for path in work_dir.rglob("*")
    } == original_mtimes

    scores = [
        (row.report, row.item, row.value)
        for row in rows
        if row.report in ("train", "test")
    ]
    assert_rows_equal(scores, run.scores.select("split", "repo_id", "pred"))
    metrics = {row.item: row.value for row in rows if row.report == "metric"}
    train_rows = [row for row in rows if row.report == "train"]
    assert metrics["auc"] == pytest.approx(run.auc)
    assert trapezoid_area((row.fpr, row.tpr) for row in train_rows) == pytest.approx(
        run.auc
    )

    models = Ensemble.load(spark, f"{work_dir}/models").models
    assert (
        metrics["n_trees"]
        == sum(model.getNumTrees for model in models)
        < 4 * config.rounds
    )
    split_count = sum(row.value for row in rows if row.report == "importance")
    assert split_count == metrics["n_leaves"] - metrics["n_trees"]

    active_ids = {row.repo_id for row in run.scores.filter("active").collect()}
    for label, sign in ((True, 1), (False, -1)):
        ranked = sorted(
            (r for r in train_rows if (r.item in active_ids) == label),
            key=lambda r: r.place,
        )
        assert [row.place for row in ranked] == list(range(1, len(ranked) + 1))
        assert ranked == sorted(ranked, key=lambda row: (sign * row.value, row.item))
    assert spark.read.parquet(f"{tmp_path}/reports/model_score_histogram").count() == 50


def test_backtest_does_not_leak_future_data(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    config = replace(QUICK_CONFIG, rounds=2)
    repos = load_repos(Inputs(spark, folder))
    commits = Inputs(spark, folder)["commits"]
    result = backtest(repos, commits, QUARTER_START_DATES, f"{tmp_path}/all", config)

    outcomes_sql = f"""SELECT split, repo_id, as_of,
            lead(n_commits) OVER (PARTITION BY split, repo_id ORDER BY as_of) > n_commits,
            rank() OVER (ORDER BY as_of) - 1
        FROM ({load_statement("commit_features_as_of")}) QUALIFY month(as_of) > 1"""
    assert_rows_equal(result.forecasts.drop("pred"), run_sql(folder, outcomes_sql)[1])
    forecasts = result.forecasts.collect()
    for as_of, auc, last_commit_auc in result.report.collect():
        scores = (
            (row.committed_next, row.pred) for row in forecasts if row.as_of == as_of
        )
        assert (
            auc == pytest.approx(pairwise_auc(scores)) and auc > last_commit_auc - 0.05
        )

    commits_to_cutoff = commits.filter("author_date <= '2021-04-01 00:00:00'")
    cutoff_forecasts = backtest(
        repos, commits_to_cutoff, QUARTER_START_DATES[:3], f"{tmp_path}/early", config
    ).forecasts
    april_forecasts = [
        (row.repo_id, row.pred) for row in forecasts if row.as_of == date(2021, 4, 1)
    ]
    assert_rows_equal(cutoff_forecasts.select("repo_id", "pred"), april_forecasts)
