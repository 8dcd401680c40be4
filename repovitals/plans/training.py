"""Training jobs that produce scores and a submission from features or raw exports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from repovitals.features.names import MODEL_FEATURES, STARTER_FEATURES
from repovitals.features.repos import load_repos, filter_test_split, filter_train_split
from repovitals.features.table import build_starter_features
from repovitals.functions.times import Recency
from repovitals.model.boosting import FULL_CONFIG, STARTER_CONFIG, Boosting
from repovitals.model.curves import EARLY_STOPPING_ROUNDS, fit_with_early_stopping
from repovitals.model.ensemble import Ensemble
from repovitals.model.folds import Folds
from repovitals.model.metrics import roc_auc
from repovitals.model.proposals import Guidance
from repovitals.model.search import TRIALS, Halving, HyperparameterSearch
from repovitals.plans.feature_build import FEATURES_TABLE, build_in_stages
from repovitals.plans.stages import RAN, Stages
from repovitals.plans.submission import SUBMISSION_DIR, write_submission
from repovitals.session import run_concurrently
from repovitals.sources.inputs import Inputs
from repovitals.sources.storage import store

MODELS = "models"
SCORES = "scores"
METRICS = "metrics"
TRIAL_LOG, TRIAL_TABLE = "trial_log", "trials"

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """The stored scores of all repositories, and the pooled out-of-fold AUC of the train rows."""

    scores: DataFrame
    auc: float | None


def train_and_predict(
    features: DataFrame,
    template: DataFrame,
    output: str,
    settings: Boosting = FULL_CONFIG,
    folds: Folds = Folds(),
    single_file: bool = False,
    model_features: Sequence[str] = MODEL_FEATURES,
) -> TrainingResult:
    """Cross-validate on a stored feature table; save models, scores, metrics and a submission."""
    ensemble = Ensemble.fit(
        filter_train_split(features), model_features, settings, folds
    )
    return _write_outputs(ensemble, features, template, output, single_file)


def train_starter_baseline(
    inputs: Inputs,
    output: str,
    settings: Boosting = STARTER_CONFIG,
    folds: Folds = Folds(),
    early_stopping_rounds: int = EARLY_STOPPING_ROUNDS,
    single_file: bool = False,
) -> TrainingResult:
    """Like :func:`train_and_predict`, with early stopping and three features that need no logs."""
    features = build_starter_features(load_repos(inputs), inputs["repo_meta"])
    features = store(features, output, FEATURES_TABLE, ["split"])
    train_df = filter_train_split(features)
    fit_result = fit_with_early_stopping(
        train_df, STARTER_FEATURES, settings, folds, early_stopping_rounds
    )
    template = inputs.as_given("submission_template")
    return _write_outputs(fit_result.ensemble, features, template, output, single_file)


def run_pipeline(
    inputs: Inputs,
    work_dir: str,
    output: str,
    settings: Boosting = FULL_CONFIG,
    folds: Folds = Folds(),
    recency: Recency = Recency(),
    single_file: bool = False,
    model_features: Sequence[str] = MODEL_FEATURES,
) -> tuple[TrainingResult, dict[str, str]]:
    """Run the pipeline from raw exports to submission, skipping stages that are up to date.

    Features, ``models``, ``scores`` and ``metrics`` are written to ``work_dir``, and the submission
    to ``output``. Returns the training result and whether each stage was executed or reused.
    """
    stages = Stages(inputs.spark, work_dir)
    features = build_in_stages(inputs, stages, recency)

    @cache
    def fit_ensemble() -> Ensemble:
        return Ensemble.fit(
            filter_train_split(features), model_features, settings, folds
        )

    input_paths = [stages.path(FEATURES_TABLE)]
    training_config = (list(model_features), settings, folds)
    stages.run(
        MODELS,
        lambda: fit_ensemble().save(inputs.spark, work_dir, MODELS),
        input_paths,
        training_config,
    )
    return (
        _score_and_submit(inputs, stages, features, fit_ensemble, output, single_file),
        stages.outcomes,
    )


def run_search_pipeline(
    inputs: Inputs,
    work_dir: str,
    output: str,
    num_trials: int = TRIALS,
    base_config: Boosting = FULL_CONFIG,
    folds: Folds = Folds(),
    recency: Recency = Recency(),
    single_file: bool = False,
    model_features: Sequence[str] = MODEL_FEATURES,
    halving: Halving | None = None,
    sampler: Guidance | None = None,
) -> tuple[TrainingResult, DataFrame]:
    """Like :func:`run_pipeline`, using the best models of a hyperparameter search.

    The search is centered on ``base_config`` and can be resumed or extended with more trials.
    Completed trials, including the best, are never refitted. The best configuration is saved with
    the ``models``. Also writes and returns the ``trials`` table.
    With ``halving``, only the best trials of shorter fits get all the rounds of ``base_config``.
    With ``sampler``, later trials are sampled near the best earlier ones.
    """
    spark = inputs.spark
    stages = Stages(inputs.spark, work_dir)
    features = build_in_stages(inputs, stages, recency)
    search_args = (
        filter_train_split(features),
        stages.path(TRIAL_LOG),
        base_config,
        model_features,
        folds,
    )
    search_result = HyperparameterSearch(*search_args, guidance=sampler).result(
        num_trials, halving
    )
    trials_df = stages.table(
        TRIAL_TABLE, lambda: search_result.table, [], (search_result.trials, halving)
    )

    @cache
    def load_best_ensemble() -> Ensemble:
        return Ensemble.load(spark, search_result.models)

    stages.run(
        MODELS,
        lambda: load_best_ensemble().save(spark, work_dir, MODELS),
        [search_result.models],
    )
    return (
        _score_and_submit(
            inputs, stages, features, load_best_ensemble, output, single_file
        ),
        trials_df,
    )


def _score_and_submit(
    inputs: Inputs,
    stages: Stages,
    features: DataFrame,
    get_cached_ensemble: Callable[[], Ensemble],
    output: str,
    single_file: bool,
) -> TrainingResult:
    """Run the stages downstream of ``models``: scores, metrics and submission."""
    spark = inputs.spark
    output_stages = Stages(inputs.spark, output)

    def compute_scores() -> DataFrame:
        models_rebuilt = stages.outcomes[MODELS] == RAN
        ensemble = (
            get_cached_ensemble()
            if models_rebuilt
            else Ensemble.load(spark, stages.path(MODELS))
        )
        return ensemble.score(features)

    def export_submission() -> None:
        template = inputs.as_given("submission_template")
        write_submission(template, filter_test_split(scores), output, single_file)

    input_paths = [stages.path(FEATURES_TABLE), stages.path(MODELS)]
    scores = stages.table(SCORES, compute_scores, input_paths, partition_by=["split"])
    input_paths = [stages.path(SCORES)]
    metrics = stages.table(METRICS, lambda: _pooled_auc(scores), input_paths)
    output_stages.run(
        SUBMISSION_DIR,
        export_submission,
        [*input_paths, inputs.paths["submission_template"]],
        single_file,
    )
    stages.outcomes |= output_stages.outcomes
    stages.report()
    return _build_training_result(scores, metrics)


def _write_outputs(
    ensemble: Ensemble,
    features: DataFrame,
    template: DataFrame,
    output: str,
    single_file: bool,
) -> TrainingResult:
    spark = features.sparkSession
    scores = store(ensemble.score(features), output, SCORES, ["split"])
    write_tasks = [
        lambda: store(_pooled_auc(scores), output, METRICS),
        lambda: write_submission(
            template, filter_test_split(scores), output, single_file
        ),
        lambda: ensemble.save(spark, output, MODELS),
    ]
    return _build_training_result(scores, run_concurrently(spark, write_tasks)[0])


def _pooled_auc(scores: DataFrame) -> DataFrame:
    return roc_auc(filter_train_split(scores))


def _build_training_result(scores: DataFrame, metrics: DataFrame) -> TrainingResult:
    auc = metrics.first().auc
    log.info("pooled out-of-fold AUC: %s", auc)
    return TrainingResult(scores, auc)
