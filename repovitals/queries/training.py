"""Queries for training, evaluating and tuning the cross-validation models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repovitals.analysis.profile import prediction_histogram
from repovitals.features.names import MODEL_FEATURES
from repovitals.features.repos import filter_test_split, filter_train_split
from repovitals.features.table import compute_features, build_starter_features
from repovitals.model import curves, importance, metrics, search
from repovitals.model.boosting import (
    QUICK_CONFIG,
    EARLY_STOPPING_CONFIG,
    STARTER_CONFIG,
)
from repovitals.model.ensemble import Ensemble
from repovitals.model.folds import Folds
from repovitals.model.proposals import Guidance
from repovitals.operators.columns import union_by_name
from repovitals.plans import training
from repovitals.plans.diagnosis import SavedRun, diagnose
from repovitals.plans.feature_build import build_features
from repovitals.session import run_concurrently
from repovitals.sources.inputs import Inputs
from repovitals.sources.storage import checkpoint_df, new_scratch_path, store


def train_and_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate on 25 features, score every repository, and write the submission."""
    return _run_full_training(
        Inputs(spark, folder), new_scratch_path(spark, "training")
    ).scores


def starter_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Train and score a baseline model on star and file counts only, without reading the logs."""
    return _run_starter_training(
        Inputs(spark, folder), new_scratch_path(spark, "starter")
    ).scores


def diagnose_saved_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Save a full run and a starter run, then diagnose each using only its saved artifacts."""
    jobs = {"full": _run_full_training, "starter": _run_starter_training}

    def train_and_diagnose(name: str) -> DataFrame:
        run_dir = new_scratch_path(spark, f"{name}-run")
        jobs[name](Inputs(spark, folder), f"{run_dir}/work")
        report = diagnose(spark, f"{run_dir}/work", f"{run_dir}/reports")
        return report.select(F.lit(name).alias("run"), "*")

    return union_by_name(
        run_concurrently(spark, [partial(train_and_diagnose, name) for name in jobs])
    )


def score_with_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload the fold models, then score the test repositories with them."""
    features = _features(spark, folder)
    fitted = Ensemble.fit(filter_train_split(features), settings=QUICK_CONFIG)
    loaded = Ensemble.load(
        spark, fitted.save(spark, new_scratch_path(spark, "saved-models"))
    )
    scores = loaded.predict(filter_test_split(features))
    return scores.select("repo_id", *loaded.member_columns, "pred")


def cross_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the model's AUC, log loss and error rate, per fold and pooled as fold -1."""
    return metrics.build_fold_report(
        _store_out_of_fold_scores(spark, folder), Folds.count
    )


def worst_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 active and 50 inactive repositories with the largest prediction errors."""
    scores = _store_out_of_fold_scores(
        spark, folder, "repo_url", *metrics.ERROR_CONTEXT_COLUMNS
    )
    return metrics.get_worst_predictions_with_context(scores)


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's contribution to each repository's score, per saved model."""
    work_dir = new_scratch_path(spark, "explained-run")
    features = build_features(Inputs(spark, folder), work_dir)
    Ensemble.fit(filter_train_split(features), settings=QUICK_CONFIG).save(
        spark, work_dir, training.MODELS
    )
    return SavedRun(spark, work_dir).explain_predictions()


def model_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full ROC curve of the out-of-fold scores, for threshold selection."""
    return metrics.roc_curve(_store_out_of_fold_scores(spark, folder))


def model_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of out-of-fold and test scores, as a sanity check before submission."""
    features = _features(spark, folder)
    ensemble = Ensemble.fit(filter_train_split(features), settings=QUICK_CONFIG)
    return prediction_histogram(ensemble.score(features))


def validation_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fold's loss and error per boosting round, to detect overfitting."""
    train_df = _train(spark, folder)
    return curves.validation_curve(
        Ensemble.fit(train_df, settings=QUICK_CONFIG), train_df
    )


def early_stopping_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Report each starter model's best round by validation AUC, and save it truncated there."""
    result = _fit_starter_with_early_stopping(spark, folder)
    result.ensemble.save(spark, new_scratch_path(spark, "stopped-models"))
    return result.report


def stop_on_held_out_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each full model with early stopping on validation loss, and save its best round."""
    result = curves.fit_with_early_stopping(
        _train(spark, folder), MODEL_FEATURES, EARLY_STOPPING_CONFIG
    )
    result.ensemble.save(spark, new_scratch_path(spark, "self-stopped-models"))
    return result.report.drop("patience")


def importance_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each fold model splits on each feature."""
    ensemble = Ensemble.fit(_train(spark, folder), settings=QUICK_CONFIG)
    return importance.importance_by_fold(spark, ensemble)


def importance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the model features by split count across folds, including the spread between folds."""
    return importance.importance_ranking(importance_by_fold(spark, folder))


def starter_importance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the three starter features by split count, up to each model's best round."""
    ensemble = _fit_starter_with_early_stopping(spark, folder).ensemble
    return importance.importance_ranking(importance.importance_by_fold(spark, ensemble))


def tune_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Run a random hyperparameter search and flag the trial with the best out-of-fold AUC."""
    return search.tune(
        _train(spark, folder), *search.get_quick_search_config(spark)
    ).drop("run_no")


def tune_by_halving(spark: SparkSession, folder: str) -> DataFrame:
    """Tune by successive halving: short fits for 4x as many candidates, full fits for the best."""
    halving, (num_finalists, base_config) = search.Halving(
        rungs=2
    ), search.get_quick_search_config(spark)
    trials = search.tune(
        _train(spark, folder),
        halving.factor * num_finalists,
        base_config,
        halving=halving,
    )
    return trials.drop("run_no")


def tune_with_guidance(spark: SparkSession, folder: str) -> DataFrame:
    """Run random trials, then an equal number of Parzen-sampled trials near the best results."""
    num_random, base_config = search.get_quick_search_config(spark)
    trials = search.tune(
        _train(spark, folder),
        2 * num_random,
        base_config,
        guidance=Guidance(num_random),
    )
    return trials.drop("run_no").withColumn("is_guided", F.col("trial") > num_random)


def feature_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the lift of metadata, tracker and commit features over the three starter features."""
    return search.compare_feature_sets(_train(spark, folder), settings=QUICK_CONFIG)


def select_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select the smallest subset of the 32 features that scores as well in repeated CV."""
    return search.select_features(_train(spark, folder), settings=QUICK_CONFIG)


def _run_full_training(inputs: Inputs, output: str) -> training.TrainingResult:
    features = build_features(inputs, output)
    template = inputs.as_given("submission_template")
    return training.train_and_predict(features, template, output, QUICK_CONFIG)


def _run_starter_training(inputs: Inputs, output: str) -> training.TrainingResult:
    return training.train_starter_baseline(inputs, output, STARTER_CONFIG)


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return checkpoint_df(compute_features(Inputs(spark, folder)))


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return checkpoint_df(filter_train_split(compute_features(Inputs(spark, folder))))


def _store_out_of_fold_scores(
    spark: SparkSession, folder: str, *context_cols: str
) -> DataFrame:
    train_df = _train(spark, folder)
    scores = Ensemble.fit(train_df, settings=QUICK_CONFIG).out_of_fold(train_df)
    scores = scores.select("repo_id", "fold", "active", "pred", *context_cols)
    return store(scores, new_scratch_path(spark, "cross-validation"), "out_of_fold")


def _fit_starter_with_early_stopping(
    spark: SparkSession, folder: str
) -> curves.EarlyStoppingResult:
    repos_df, meta_df = Inputs(spark, folder).read("train_repos", "repo_meta")
    train_df = checkpoint_df(build_starter_features(repos_df, meta_df))
    return curves.fit_with_early_stopping(train_df, settings=STARTER_CONFIG)
