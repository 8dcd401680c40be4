"""Tests for hyperparameter search: trial persistence, reuse and resources shared between trials."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from repovitals.model.boosting import PARTITIONS_SETTING, QUICK_CONFIG, Boosting
from repovitals.model.ensemble import Ensemble
from repovitals.model.folds import Folds
from repovitals.model.proposals import Guidance
from repovitals.model.search import (
    TRIALS_SETTING,
    Halving,
    HyperparameterSearch,
    get_best_trial,
    sample_trial_configs,
    get_quick_search_config,
)
from repovitals.plans.submission import read_submission
from repovitals.plans.training import run_search_pipeline
from repovitals.session import total_cores
from repovitals.sources.inputs import Inputs
from tests.support import (
    assert_rows_equal,
    configured,
    get_data_folder,
    pairwise_auc,
    collect_rows,
)

FAST_SETTINGS = replace(QUICK_CONFIG, rounds=1)
TWO_FOLDS = Folds(2)


@pytest.fixture(scope="module")
def train(spark):
    columns = [f"pmod(hash(id, '{name}'), 100) AS {name}" for name in "abc"]
    df = spark.range(1000).selectExpr("string(id) AS repo_id", *columns)
    return df.withColumn("active", F.expr("a + b + c > 150"))


@pytest.fixture
def fits(spark, monkeypatch):
    """Record the settings, training DataFrame and scheduler pool of every model fit."""
    original_fit, calls = Boosting.fit, []

    def spy_fit(settings, df, held_out):
        calls.append(
            (settings, df, spark.sparkContext.getLocalProperty("spark.scheduler.pool"))
        )
        return original_fit(settings, df, held_out)

    monkeypatch.setattr(Boosting, "fit", spy_fit)
    return calls


def make_search(
    train_df, folder, base_config=FAST_SETTINGS, features="ab", folds=TWO_FOLDS
):
    return HyperparameterSearch(
        train_df, str(folder), base_config, list(features), folds
    )


def test_trials_share_training_matrix_and_use_separate_fair_pools(
    spark, train, tmp_path, fits
):
    make_search(train, tmp_path).run(3)
    assert len(fits) == 6 and len({id(df) for _, df, _ in fits}) == 1
    assert len({(settings, pool) for settings, _, pool in fits}) == 3
    assert len({pool for *_, pool in fits}) == 3
    assert spark.conf.get("spark.scheduler.mode") == "FAIR"


def test_search_resumes_without_refitting_completed_trials(
    spark, train, tmp_path, fits
):
    interrupted_search = make_search(train, tmp_path)
    original_add = interrupted_search.log.add

    def fail_from_third_trial(trial, ensemble):
        if trial.number >= 3:
            # Simulate a partially written trial record.
            Path(interrupted_search.log.path(3)).write_text(
                '{"number": 3, "settings": {"rou'
            )
            raise OSError("lost the connection")
        original_add(trial, ensemble)

    interrupted_search.log.add = fail_from_third_trial
    with pytest.raises(OSError):
        interrupted_search.run(300, at_once=1)
    assert len(fits) <= 8

    fits.clear()
    with configured(spark, {PARTITIONS_SETTING: "5"}):
        trials = make_search(train.repartition(3), tmp_path).run(4)
    assert [trial.run_no for trial in trials] == [1, 1, 2, 2]
    assert [trial.settings for trial in trials] == sample_trial_configs(
        replace(FAST_SETTINGS, partitions=2), 4
    )
    assert {settings for settings, *_ in fits} == {
        trial.settings for trial in trials[2:]
    }
    assert make_search(train, tmp_path).run(4) == trials and len(fits) == 4


def test_trials_are_not_reused_when_data_features_folds_or_rounds_change(
    train, tmp_path
):
    make_search(train, tmp_path).run(1)
    variants = [
        make_search(
            train.withColumn("a", F.expr("if(repo_id = '7', NULL, a)")), tmp_path
        ),
        make_search(
            train.withColumn("active", F.expr("active != (repo_id = '7')")), tmp_path
        ),
        make_search(train, tmp_path, features="abc"),
        make_search(train, tmp_path, folds=Folds(2, seed=1)),
        make_search(train, tmp_path, replace(FAST_SETTINGS, rounds=2)),
    ]
    assert make_search(train, tmp_path).log.get(1) and not any(
        search.log.get(1) for search in variants
    )


def test_submission_uses_models_from_best_trial(spark, tmp_path, fits):
    io_args = (
        Inputs(spark, get_data_folder("sf0.01")),
        f"{tmp_path}/work",
        f"{tmp_path}/out",
    )
    result, trials_df = run_search_pipeline(*io_args, 3, FAST_SETTINGS, TWO_FOLDS)
    best_trial = trials_df.filter("is_best").first()
    oof_predictions = collect_rows(
        result.scores.filter("split = 'train'").select("active", "pred")
    )
    assert best_trial.auc == result.auc == pytest.approx(pairwise_auc(oof_predictions))
    saved_ensemble = Ensemble.load(spark, f"{tmp_path}/work/models")
    assert saved_ensemble.settings.learning_rate == best_trial.learning_rate
    test_scores_df = result.scores.filter("split = 'test'").select("repo_id", "pred")
    assert_rows_equal(read_submission(spark, f"{tmp_path}/out"), test_scores_df)

    assert_rows_equal(
        run_search_pipeline(*io_args, 3, FAST_SETTINGS, TWO_FOLDS)[1], trials_df
    )
    assert len(fits) == 6 and not list(tmp_path.glob("*/_replaced"))


def test_halving_rounds_grow_by_factor_up_to_max_rounds():
    assert Halving().rounds(2000) == [125, 500, 2000]
    assert Halving(5, 3).rounds(4) == [1, 2, 4] and Halving(1).rounds(7) == [7]
    for rungs, factor in ((0, 2), (2, 1)):
        with pytest.raises(ValueError, match="at least"):
            Halving(rungs, factor)


def test_halving_promotes_only_top_trials_and_resumes_from_any_rung(
    train, tmp_path, fits
):
    base_config = replace(FAST_SETTINGS, rounds=2)
    halving = Halving(2, 2)
    search = make_search(train, tmp_path, base_config)
    first_rung, final_rung = search.run_halving(4, halving)
    best_two = sorted(first_rung, key=lambda trial: (-trial.auc, trial.number))[:2]
    assert [(trial.number, trial.settings) for trial in final_rung] == [
        (trial.number, replace(trial.settings, rounds=2)) for trial in sorted(best_two)
    ]
    assert [settings.rounds for settings, *_ in fits] == [1] * 8 + [2] * 4
    assert len({id(df) for _, df, _ in fits}) == 1

    # Simulate a partially written trial record.
    Path(search.log.at_rounds(2).path(final_rung[1].number)).write_text('{"number": ')
    fits.clear()
    resumed = make_search(train, tmp_path, base_config).run_halving(4, halving)
    assert resumed == [first_rung, [final_rung[0], final_rung[1]._replace(run_no=2)]]
    assert [settings for settings, *_ in fits] == [final_rung[1].settings] * 2


def test_halving_search_submits_best_trial_from_final_rung(spark, tmp_path, fits):
    io_args = (
        Inputs(spark, get_data_folder("sf0.01")),
        f"{tmp_path}/work",
        f"{tmp_path}/out",
    )
    search_args = 3, replace(FAST_SETTINGS, rounds=2), TWO_FOLDS
    result, trials_df = run_search_pipeline(
        *io_args, *search_args, halving=Halving(2, 2)
    )
    (best_trial,), final_rung = (
        trials_df.filter("is_best").collect(),
        trials_df.filter("rounds = 2").collect(),
    )
    assert (trials_df.count(), len(final_rung), len(fits)) == (5, 2, 10)
    assert best_trial in final_rung and best_trial.auc == result.auc == max(
        row.auc for row in final_rung
    )
    saved_settings = Ensemble.load(spark, f"{tmp_path}/work/models").settings
    assert (saved_settings.rounds, saved_settings.learning_rate) == (
        2,
        best_trial.learning_rate,
    )


def test_guided_search_resumed_mid_batch_matches_uninterrupted_search(
    spark, train, tmp_path, fits
):
    def make_guided_search(name):
        return HyperparameterSearch(
            train,
            f"{tmp_path}/{name}",
            FAST_SETTINGS,
            ["a", "b"],
            TWO_FOLDS,
            0,
            Guidance(2, 2),
        )

    make_guided_search("stopped").run(3)
    resumed = make_guided_search("stopped").result(6)
    assert [trial.run_no for trial in resumed.trials] == [1, 1, 1, 2, 2, 2] and len(
        fits
    ) == 12
    assert (
        Ensemble.load(spark, resumed.models).settings
        == get_best_trial(resumed.trials).settings
    )

    uninterrupted = make_guided_search("unstopped").run(6, at_once=1)
    assert [trial._replace(run_no=1) for trial in resumed.trials] == uninterrupted
    unguided_configs = sample_trial_configs(replace(FAST_SETTINGS, partitions=2), 6)
    assert [trial.settings in unguided_configs for trial in uninterrupted] == [
        True
    ] * 2 + [False] * 4


def test_sampler_proposes_first_rung_of_halving_search(train, tmp_path):
    base_config = replace(FAST_SETTINGS, rounds=2)
    sampler = Guidance(2, 2)
    search = HyperparameterSearch(
        train, str(tmp_path), base_config, ["a", "b"], TWO_FOLDS, guidance=sampler
    )
    first_rung, (final_trial,) = search.run_halving(4, Halving(2, 4))
    assert [trial.settings for trial in first_rung[2:]] == sampler.next_wave(
        first_rung[:2]
    )
    assert final_trial.settings == replace(
        get_best_trial(first_rung).settings, rounds=2
    )


def test_quick_search_trial_count_is_configurable(spark):
    with configured(spark, {TRIALS_SETTING: "300"}):
        n_trials, base_config = get_quick_search_config(spark)
    assert (n_trials, get_quick_search_config(spark)[0]) == (300, 4)
    assert all(
        (base_config.rounds - 1) * config.learning_rate > 1
        for config in sample_trial_configs(base_config, n_trials)
    )


@pytest.mark.parametrize(
    ("n_rows", "tasks"), [(0, 2), (64_000, 2), (640_000, 3), (10**9, 7)]
)
def test_partitions_per_fit_scale_with_row_count_up_to_core_count(
    spark, as_if_on_seven_cores, n_rows, tasks
):
    assert FAST_SETTINGS.in_session(spark, n_rows).partitions == tasks
    with configured(spark, {PARTITIONS_SETTING: "5"}):
        assert FAST_SETTINGS.in_session(spark, n_rows).partitions == 5


def test_halving_does_not_overpartition_small_datasets(
    train, tmp_path, fits, as_if_on_seven_cores
):
    make_search(train, tmp_path, replace(FAST_SETTINGS, rounds=2)).run_halving(
        2, Halving(2, 2)
    )
    assert [df.rdd.getNumPartitions() for _, df, _ in fits] == [2] * 6


def test_small_guided_search_on_cluster_matches_two_partition_search(
    train, tmp_path, as_if_on_seven_cores
):
    auto_partitioned_trials, two_partition_trials = (
        HyperparameterSearch(
            train, str(tmp_path), base_config, ["a", "b"], TWO_FOLDS, 0, Guidance(2, 2)
        ).run(3)
        for base_config in (FAST_SETTINGS, replace(FAST_SETTINGS, partitions=2))
    )
    assert auto_partitioned_trials == two_partition_trials


@pytest.mark.parametrize(("room", "at_once"), [(500, 1), (2_500, 2)])
def test_trial_concurrency_is_limited_by_memory(
    spark, train, tmp_path, fits, monkeypatch, room, at_once
):
    baseline_trials = make_search(train, tmp_path / "roomy").run(3)
    fits.clear()
    monkeypatch.setattr(
        "repovitals.model.search.BINNED_ROWS_PER_CORE", room // total_cores(spark)
    )
    assert make_search(train, tmp_path / "tight").run(3) == baseline_trials
    assert len({pool for *_, pool in fits}) == at_once


@pytest.mark.parametrize(("cores", "at_once"), [(12, 2), (24, 3), (400, 4)])
def test_concurrent_fits_exceed_eight_only_with_spare_cores_or_override(
    train, tmp_path, fits, monkeypatch, cores, at_once
):
    monkeypatch.setattr("repovitals.model.search.total_cores", lambda spark: cores)
    override_trials = make_search(train, tmp_path / "asked", folds=Folds(4)).run(
        5, at_once=5
    )
    assert len({pool for *_, pool in fits}) == 5
    fits.clear()
    assert (
        make_search(train, tmp_path / "open", folds=Folds(4)).run(5) == override_trials
    )
    assert len(fits) == 20 and len({pool for *_, pool in fits}) == at_once
