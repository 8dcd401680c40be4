"""Per-round validation curves and early stopping for the fold models."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repovitals.features.names import STARTER_FEATURES
from repovitals.functions.arrays import prefix_sums
from repovitals.model.boosting import (
    STARTER_CONFIG,
    Boosting,
    truncate_model,
    get_leaf_margins,
)
from repovitals.model.ensemble import Ensemble, apply_model, fit_folds
from repovitals.model.folds import Folds
from repovitals.model.metrics import cross_entropy, is_misclassified
from repovitals.model.round_auc import auc_by_round
from repovitals.operators.columns import create_literal_df, union_by_name
from repovitals.session import run_concurrently

EARLY_STOPPING_ROUNDS = 100

_EARLY_STOPPING_SCHEMA = """fold int, n_valid bigint, round_limit int, patience int,
    auc_by_round array<double>, best_round int, best_auc double"""


class EarlyStoppingResult(NamedTuple):
    """Models truncated to their best rounds, and a report with each fold's AUC history."""

    ensemble: Ensemble
    report: DataFrame


def score_by_round(
    ensemble: Ensemble, train_df: DataFrame, held_out_only: bool = False
) -> DataFrame:
    """Return staged predictions: each row's ``pred`` for every ``fold`` model and ``round_no``.

    Each tree is evaluated once per row. Leaf margins are looked up and cumulatively summed within
    the row, without a shuffle. ``held_out`` marks rows that the model was not trained on.
    """
    df = ensemble.vectorised(ensemble.folds.assign(train_df))
    return _score_folds_by_round(dict(enumerate(ensemble.models)), df, held_out_only)


def validation_curve(ensemble: Ensemble, train_df: DataFrame) -> DataFrame:
    """Compute training log loss, validation log loss and validation error per fold and round."""
    held_out = F.col("held_out")
    curve_df = (
        score_by_round(ensemble, train_df)
        .groupBy("fold", "round_no")
        .agg(
            F.count_if(held_out).alias("n_valid"),
            F.avg(F.when(~held_out, cross_entropy())).alias("fit_log_loss"),
            F.avg(F.when(held_out, cross_entropy())).alias("valid_log_loss"),
            F.avg(F.when(held_out, is_misclassified())).alias("valid_error"),
        )
    )
    return curve_df.filter("n_valid > 0")


def fit_with_early_stopping(
    train_df: DataFrame,
    features: Sequence[str] = STARTER_FEATURES,
    settings: Boosting = STARTER_CONFIG,
    folds: Folds = Folds(),
    patience: int = EARLY_STOPPING_ROUNDS,
) -> EarlyStoppingResult:
    """Fit each fold until validation AUC stalls for ``patience`` rounds, and keep its best round.

    Spark can neither monitor AUC during training nor warm-start a model. However, a longer run
    starts with the same trees, so folds that have not stopped are refitted with twice the rounds,
    up to ``settings.rounds``. A fold whose validation rows lack a class keeps all its trees.

    For long runs, set ``settings.stop_tolerance``. Each fold is then fitted only once, until Spark
    detects a plateau in validation loss, and the best round up to that point is kept.
    """
    if patience < 1:
        raise ValueError(f"patience must be at least 1, not {patience}")
    spark = train_df.sparkSession
    settings = settings.in_session(spark, train_df.count())
    unfitted = Ensemble((), tuple(features), folds, settings=settings)
    df = unfitted.fitting_rows(train_df)
    pending_folds = list(range(folds.count))
    models = {}
    report_rows = []
    n_rounds = patience if settings.stop_tolerance is None else settings.rounds
    while pending_folds:
        n_rounds = min(2 * n_rounds, settings.rounds)
        fitted = dict(
            zip(
                pending_folds,
                fit_folds(df, replace(settings, rounds=n_rounds), pending_folds),
            )
        )
        fold_sizes, histories = _compute_validation_aucs(
            fitted, df.withColumn("active", F.expr("label = 1"))
        )
        for fold, model in fitted.items():
            aucs = truncate_auc_history(histories[fold], patience)
            if len(aucs) == n_rounds < settings.rounds:
                continue
            best_auc = max(aucs, default=None)
            best_round = aucs.index(best_auc) + 1 if aucs else None
            models[fold] = truncate_model(spark, model, best_round) if aucs else model
            report_rows.append(
                (
                    fold,
                    fold_sizes[fold],
                    settings.rounds,
                    patience,
                    aucs,
                    best_round,
                    best_auc,
                )
            )
            pending_folds.remove(fold)
    ensemble = replace(
        unfitted, models=tuple(models[fold] for fold in range(folds.count))
    )
    return EarlyStoppingResult(
        ensemble, create_literal_df(spark, _EARLY_STOPPING_SCHEMA, sorted(report_rows))
    )


def truncate_auc_history(aucs: Sequence[float], patience: int) -> list[float]:
    """Truncate the AUC history once ``patience`` rounds have passed without improvement."""
    best_idx = 0
    for idx, auc in enumerate(aucs):
        if auc > aucs[best_idx]:
            best_idx = idx
        if idx - best_idx == patience:
            return list(aucs[: idx + 1])
    return list(aucs)


def _score_folds_by_round(
    models: Mapping[int, GBTClassificationModel], df: DataFrame, held_out_only: bool
) -> DataFrame:
    def score_fold(fold: int) -> DataFrame:
        # The hyperparameters bound the number of leaves, regardless of data size.
        margins_json = json.dumps(get_leaf_margins(df.sparkSession, models[fold]))
        margins = F.from_json(F.lit(margins_json), "array<array<double>>")
        leaves = vector_to_array("leaves").cast("array<int>")
        tree_margins = F.transform(
            leaves, lambda leaf, tree: F.get(F.get(margins, tree), leaf)
        )
        flagged_df = df.withColumn("held_out", F.col("fold") == fold)
        flagged_df = flagged_df.filter("held_out") if held_out_only else flagged_df
        staged_df = apply_model(models[fold], flagged_df, leaves="leaves").select(
            "held_out",
            "repo_id",
            "active",
            F.posexplode_outer(prefix_sums(tree_margins)),
        )
        columns = "pos + 1 AS round_no", "held_out", "repo_id", "active"
        return staged_df.selectExpr(
            f"{fold} AS fold", *columns, "1 / (1 + exp(-col)) AS pred"
        )

    return union_by_name(
        run_concurrently(
            df.sparkSession, [partial(score_fold, fold) for fold in models]
        )
    )


def _compute_validation_aucs(
    models: Mapping[int, GBTClassificationModel], df: DataFrame
) -> tuple[dict[int, int], dict[int, list[float]]]:
    """Return each fold's validation row count and, if both classes are present, its AUC by round."""

    def compute_fold_curve(fold: int) -> DataFrame:
        curve_df = auc_by_round(models[fold], df.filter(f"fold = {fold}"))
        return curve_df.selectExpr(f"{fold} AS fold", "*")

    curves_df = union_by_name(
        run_concurrently(
            df.sparkSession, [partial(compute_fold_curve, fold) for fold in models]
        )
    )
    fold_sizes = dict.fromkeys(models, 0)
    histories: dict[int, list[float]] = {fold: [] for fold in models}
    for row in sorted(curves_df.collect()):
        fold_sizes[row.fold] = row.n_active + row.n_inactive
        if row.auc is not None:
            histories[row.fold].append(row.auc)
    return fold_sizes, histories
