"""Tests for the fold models: out-of-fold accuracy and consistency of scores and diagnostics."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from repovitals.analysis.profile import prediction_histogram
from repovitals.features.names import MODEL_FEATURES
from repovitals.features.repos import filter_train_split
from repovitals.features.table import compute_features
from repovitals.model import boosting, curves, importance, metrics, search
from repovitals.model.boosting import QUICK_CONFIG, STARTER_CONFIG, truncate_model
from repovitals.model.ensemble import Ensemble
from repovitals.model.folds import Folds
from repovitals.queries import history, training
from repovitals.sources.inputs import Inputs
from repovitals.sources.schemas import SchemaError
from repovitals.sources.storage import checkpoint_df
from tests.support import (
    assert_rows_equal,
    configured,
    get_data_folder,
    get_executed_plan,
    pairwise_auc,
    collect_rows,
)

FAST_SETTINGS = replace(QUICK_CONFIG, rounds=2, max_depth=3)
TWO_FOLDS = Folds(2)


@pytest.fixture(scope="module")
def features(spark):
    return checkpoint_df(compute_features(Inputs(spark, get_data_folder("sf0.01"))))


@pytest.fixture(scope="module")
def train(features):
    return filter_train_split(features)


@pytest.fixture(scope="module")
def ensemble(train):
    return Ensemble.fit(train, settings=QUICK_CONFIG)


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic dataset whose label depends only on features ``a`` and ``b``."""
    columns = [f"pmod(hash(id, '{name}'), 100) AS {name}" for name in "abcdefgh"]
    df = spark.range(3_000).selectExpr("string(id) AS repo_id", *columns)
    return df.withColumn("active", F.expr("a > 40 AND b > 50"))


def held_out(ensemble, train_df):
    return ensemble.out_of_fold(train_df).select("repo_id", "fold", "active", "pred")


def test_out_of_fold_auc_beats_last_commit_baseline(ensemble, train):
    auc = pairwise_auc(collect_rows(held_out(ensemble, train).select("active", "pred")))
    assert auc > pairwise_auc(collect_rows(train.select("active", "last_commit_date")))


def test_score_returns_one_probability_per_row(ensemble, features):
    scores_df = checkpoint_df(ensemble.score(features))
    assert_rows_equal(
        scores_df.select("split", "repo_id", "active"),
        features.select(features.columns[:3]),
    )
    for row in scores_df.collect():
        assert 0 < row.pred < 1 and (row.fold is None) == (row.split == "test")
    histogram_totals_df = (
        prediction_histogram(scores_df).groupBy("split").agg(F.sum("n_repos"))
    )
    assert_rows_equal(histogram_totals_df, features.groupBy("split").count())


def test_out_of_fold_predictions_have_no_label_leakage(train):
    flipped_df = TWO_FOLDS.assign(train).withColumn(
        "active", F.expr("active != (fold = 0)")
    )
    before, after = (
        held_out(
            Ensemble.fit(df, settings=FAST_SETTINGS, folds=TWO_FOLDS), train
        ).toPandas()
        for df in (train, flipped_df)
    )
    assert before[before.fold == 0].equals(after[after.fold == 0])
    assert not before[before.fold == 1].equals(after[after.fold == 1])


def test_truncated_model_matches_shorter_fit_regardless_of_row_order(
    spark, ensemble, features
):
    shuffled_df = filter_train_split(
        features.repartition(7).sortWithinPartitions(F.desc("n_stars"))
    )
    short_fit = Ensemble.fit(shuffled_df, settings=replace(QUICK_CONFIG, rounds=3))
    truncated = replace(
        ensemble, models=tuple(truncate_model(spark, m, 3) for m in ensemble.models)
    )
    assert_rows_equal(
        held_out(short_fit, shuffled_df), held_out(truncated, shuffled_df)
    )
    third_round_df = curves.score_by_round(
        ensemble, shuffled_df, held_out_only=True
    ).where("round_no = 3")
    assert_rows_equal(
        third_round_df.select("repo_id", "fold", "active", "pred"),
        held_out(short_fit, shuffled_df),
    )


def test_save_and_load_preserves_predictions(spark, ensemble, features, tmp_path):
    loaded = Ensemble.load(spark, ensemble.save(spark, str(tmp_path)))
    assert loaded.settings == replace(QUICK_CONFIG, partitions=2)
    reordered_df = features.select(features.columns[::-1])
    columns = ["repo_id", *ensemble.member_columns, "pred"]
    scores = collect_rows(loaded.predict(reordered_df).select(columns))
    assert_rows_equal(scores, ensemble.predict(features).select(columns))
    assert all(row[-1] == pytest.approx(np.mean(row[1:-1])) for row in scores)
    with pytest.raises(SchemaError, match="n_merge"):
        loaded.predict(features.drop("n_merge"))


def test_interrupted_save_does_not_mix_models_from_different_runs(
    spark, ensemble, tmp_path
):
    def fail_save(path):
        raise OSError(f"no space left for {path}")

    ensemble.save(spark, str(tmp_path))
    failing_ensemble = replace(
        ensemble, models=(*ensemble.models[1:], SimpleNamespace(save=fail_save))
    )
    with pytest.raises(OSError, match="no space"):
        failing_ensemble.save(spark, str(tmp_path))
    loaded = Ensemble.load(spark, f"{tmp_path}/models")
    assert [model.uid for model in loaded.models] == [
        model.uid for model in ensemble.models
    ]
    with pytest.raises(OSError, match="no space"):
        failing_ensemble.save(spark, str(tmp_path), "first")
    with pytest.raises(FileNotFoundError, match="no complete set"):
        Ensemble.load(spark, f"{tmp_path}/first")


def test_validation_curve_last_round_matches_final_model(ensemble, train):
    curve_df = checkpoint_df(curves.validation_curve(ensemble, train))
    last_round_df = curve_df.where(f"round_no = {QUICK_CONFIG.rounds}").drop(
        "round_no", "fit_log_loss"
    )
    assert_rows_equal(
        last_round_df,
        metrics.loss_and_error(held_out(ensemble, train), ["fold"]).drop("accuracy"),
    )
    for _, losses in curve_df.toPandas().sort_values("round_no").groupby("fold"):
        assert list(losses.round_no) == list(range(1, QUICK_CONFIG.rounds + 1))
        assert losses.fit_log_loss.is_monotonic_decreasing


def test_validation_curve_shuffles_only_partial_aggregates(ensemble, train):
    plan = get_executed_plan(curves.validation_curve(ensemble, train))
    assert "Window" not in plan and plan.count("Exchange ") == 1


def test_partition_count_is_configurable(planted):
    unfitted = Ensemble((), ("a",), settings=replace(FAST_SETTINGS, partitions=5))
    partition_ids_df = (
        unfitted.fitting_rows(planted).select(F.spark_partition_id()).distinct()
    )
    assert (
        partition_ids_df.count() == 5
        and QUICK_CONFIG.bins == STARTER_CONFIG.bins == 255
    )


@pytest.mark.parametrize(
    "query",
    [
        training.train_and_predict,
        training.starter_baseline,
        training.early_stopping_rounds,
        training.tune_parameters,
        history.backtest_activity_forecast,
    ],
)
def test_queries_fit_with_partition_count_from_session_config(
    spark, monkeypatch, query
):
    def raise_with_partition_count(classifier, df):
        raise InterruptedError(f"{df.rdd.getNumPartitions()} tasks")

    monkeypatch.setattr(GBTClassifier, "fit", raise_with_partition_count)
    with configured(spark, {"spark.repovitals.boosting.partitions": "5"}):
        with pytest.raises(InterruptedError, match="^5 tasks"):
            query(spark, get_data_folder("sf0.001"))


def test_session_partition_config_is_optional_and_must_be_positive(spark):
    assert QUICK_CONFIG.in_session(spark) == replace(QUICK_CONFIG, partitions=2)
    with configured(spark, {"spark.repovitals.boosting.partitions": "0"}):
        with pytest.raises(ValueError, match="positive integer"):
            QUICK_CONFIG.in_session(spark)


def test_cluster_fit_uses_default_parallelism_and_saves_partition_count(
    spark, planted, monkeypatch, tmp_path
):
    original_fit = GBTClassifier.fit
    partition_counts = []

    def spy_fit(classifier, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(classifier, df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    monkeypatch.setattr(boosting, "is_local", lambda spark: False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 7)
    model_path = Ensemble.fit(planted, ["a"], FAST_SETTINGS, TWO_FOLDS).save(
        spark, str(tmp_path)
    )
    assert (
        partition_counts == [7, 7]
        and Ensemble.load(spark, model_path).settings.partitions == 7
    )


@pytest.mark.parametrize(
    ("master", "on_demand", "tasks"),
    [
        ("local[64]", "false", 2),
        ("local-cluster[3,2,1024]", "false", 6),
        ("yarn", "true", 900),
    ],
)
def test_default_partition_count_depends_on_master_and_dynamic_allocation(
    master, on_demand, tasks
):
    conf = {
        "spark.dynamicAllocation.enabled": on_demand,
        "spark.sql.shuffle.partitions": "900",
    }
    context = SimpleNamespace(master=master, defaultParallelism=6)
    session = SimpleNamespace(sparkContext=context, conf=conf)
    assert QUICK_CONFIG.in_session(session).partitions == tasks
    assert replace(QUICK_CONFIG, partitions=3).in_session(session).partitions == 3


def test_later_trees_outweigh_first_tree_in_short_searches():
    n_later_trees = search.min_informative_rounds(4) - 1
    assert all(
        n_later_trees * trial.learning_rate > 1
        for trial in search.sample_trial_configs(QUICK_CONFIG, 4)
    )


def test_feature_importance_matches_split_counts_in_saved_trees(
    spark, ensemble, tmp_path
):
    importance_df = importance.importance_by_fold(spark, ensemble)
    ensemble.models[2].save(str(tmp_path / "model"))
    nodes = spark.read.parquet(f"{tmp_path}/model/data").select("nodeData.*").collect()
    split_features = [
        MODEL_FEATURES[node.split.featureIndex] for node in nodes if node.leftChild >= 0
    ]
    totals = (QUICK_CONFIG.rounds, len(nodes) - len(split_features))
    expected = [
        (3, name, split_features.count(name), *totals) for name in MODEL_FEATURES
    ]
    assert_rows_equal(importance_df.where("fold_no = 3"), expected)

    ranking = sorted(
        importance.importance_ranking(importance_df).collect(),
        key=lambda row: row.place,
    )
    assert ranking == sorted(ranking, key=lambda row: (-sum(row.by_fold), row.feature))
    for row in ranking:
        assert (row.by_fold[2], row.total) == (
            split_features.count(row.feature),
            sum(row.by_fold),
        )
        assert list(row[4:]) == list(np.quantile(row.by_fold, [0, 0.25, 0.5, 0.75, 1]))


@pytest.mark.parametrize(
    ("aucs", "kept"),
    [([], 0), ([1, 2, 3], 3), ([1, 2, 2, 2, 9], 4), ([3, 1, 4, 1, 1, 9], 5)],
)
def test_patience_resets_only_on_strict_auc_improvement(aucs, kept):
    assert curves.truncate_auc_history(aucs, patience=2) == aucs[:kept]


def test_early_stopping_keeps_best_round(spark, train, tmp_path):
    settings = replace(STARTER_CONFIG, rounds=500, max_depth=3)
    result = curves.fit_with_early_stopping(
        train, settings=settings, folds=TWO_FOLDS, patience=2
    )
    loaded = Ensemble.load(spark, result.ensemble.save(spark, str(tmp_path)))
    scores = collect_rows(held_out(loaded, train))
    for fold_report in result.report.collect():
        rows = [
            (active, pred)
            for _, fold, active, pred in scores
            if fold == fold_report.fold
        ]
        assert len(fold_report.auc_by_round) == fold_report.best_round + 2
        assert loaded.models[fold_report.fold].getNumTrees == fold_report.best_round
        assert (fold_report.n_valid, fold_report.best_auc) == (
            len(rows),
            pytest.approx(pairwise_auc(rows)),
        )


def test_early_stopping_on_validation_loss_does_not_refit(spark, train, monkeypatch):
    original_fit, fit_calls = GBTClassifier.fit, []

    def spy_fit(classifier, df):
        model = original_fit(classifier, df)
        fit_calls.append((classifier.getMaxIter(), model.getNumTrees))
        return model

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    settings = replace(STARTER_CONFIG, rounds=2000, max_depth=2, stop_tolerance=0.002)
    result = curves.fit_with_early_stopping(train, settings=settings, folds=TWO_FOLDS)
    assert len(fit_calls) == 2 and all(
        max_iter == 2000 and 1 < n_trees < 100 for max_iter, n_trees in fit_calls
    )
    scores = collect_rows(held_out(result.ensemble, train))
    for fold_report in result.report.collect():
        rows = [
            (active, pred)
            for _, fold, active, pred in scores
            if fold == fold_report.fold
        ]
        assert (
            fold_report.best_auc
            == max(fold_report.auc_by_round)
            == pytest.approx(pairwise_auc(rows))
        )


def test_early_stopping_does_not_over_partition_small_input(
    planted, as_if_on_seven_cores
):
    settings = replace(FAST_SETTINGS, stop_tolerance=0)
    auto_result, explicit_result = (
        curves.fit_with_early_stopping(planted, ["a", "c"], config, TWO_FOLDS)
        for config in (settings, replace(settings, partitions=2))
    )
    assert auto_result.ensemble.settings.partitions == 2
    assert_rows_equal(auto_result.report, explicit_result.report)


def test_validation_rows_are_excluded_from_training(planted):
    settings = replace(FAST_SETTINGS, rounds=1, stop_tolerance=0)
    flipped_df = TWO_FOLDS.assign(planted).withColumn(
        "active", F.expr("active != (fold = 0)")
    )
    before_df, after_df = (
        held_out(Ensemble.fit(df, ["a", "b"], settings, TWO_FOLDS), planted).where(
            "fold = 0"
        )
        for df in (planted, flipped_df)
    )
    assert_rows_equal(before_df, after_df)


def test_auc_is_null_for_single_class(planted):
    inactive_df = planted.where("NOT active")
    report_df = curves.fit_with_early_stopping(
        inactive_df, ["a"], FAST_SETTINGS, TWO_FOLDS
    ).report
    assert_rows_equal(
        report_df.select("auc_by_round", "best_round", "best_auc"),
        [([], None, None)] * 2,
    )
    trials_df = search.tune(inactive_df, 2, FAST_SETTINGS, ["a"], TWO_FOLDS)
    assert_rows_equal(
        trials_df.select("trial", "auc", "is_best"), [(1, None, True), (2, None, False)]
    )


def test_fit_raises_when_all_rows_are_in_one_fold(planted):
    with pytest.raises(ValueError, match="too few"):
        Ensemble.fit(planted.where("repo_id = '1'"), ["a"], FAST_SETTINGS)


def test_best_trial_is_reproducible_from_reported_hyperparameters(planted):
    trials = search.tune(
        planted, 3, FAST_SETTINGS, ["a", "b", "c"], TWO_FOLDS
    ).collect()
    (best,) = [trial for trial in trials if trial.is_best]
    assert best.auc == max(trial.auc for trial in trials)
    assert len({trial.learning_rate for trial in trials}) == 3
    settings = replace(
        FAST_SETTINGS,
        learning_rate=best.learning_rate,
        max_depth=best.num_leaves.bit_length() - 1,
        min_rows_per_leaf=best.min_data_in_leaf,
        row_fraction=best.bagging_fraction,
        feature_fraction=best.feature_fraction,
    )
    refit_scores_df = held_out(
        Ensemble.fit(planted, ["a", "b", "c"], settings, TWO_FOLDS), planted
    )
    assert pairwise_auc(
        collect_rows(refit_scores_df.select("active", "pred"))
    ) == pytest.approx(best.auc)


def test_feature_set_comparison_reports_incremental_auc_gain(planted):
    feature_sets = {"noise": ["c"], "half": ["c", "a"], "all": ["c", "a", "b"]}
    noise, half, full = search.compare_feature_sets(
        planted, feature_sets, FAST_SETTINGS, TWO_FOLDS
    ).collect()
    assert (noise.gain, noise.auc) == (None, pytest.approx(0.5, abs=0.05))
    assert full.auc > 0.99 and full.gain == full.auc - half.auc > 0.1


def test_feature_selection_finds_informative_features(planted):
    selection_df = search.select_features(
        planted, list("hgfedcba"), FAST_SETTINGS, TWO_FOLDS
    )
    selected = selection_df.where("selected").collect()
    assert {row.feature for row in selected} == {"a", "b"}
    assert {row.place for row in selected} == {1, 2} and selected[0].selected_auc > 0.99


def test_feature_selection_tries_subset_sizes_between_halving_steps(planted):
    three_feature_df = planted.withColumn(
        "active", F.expr("a > 30 AND b > 30 AND c > 30")
    )
    selection_df = search.select_features(
        three_feature_df, list("dcba"), FAST_SETTINGS, TWO_FOLDS, repeats=1
    )
    assert_rows_equal(selection_df.where("selected").select("feature"), zip("abc"))


def test_constant_features_produce_trees_without_splits(spark, planted):
    fitted = Ensemble.fit(
        planted.withColumn("a", F.lit(None).cast("int")),
        ["a"],
        FAST_SETTINGS,
        TWO_FOLDS,
    )
    expected = [
        (fold_no, "a", 0, FAST_SETTINGS.rounds, FAST_SETTINGS.rounds)
        for fold_no in (1, 2)
    ]
    assert_rows_equal(importance.importance_by_fold(spark, fitted), expected)
