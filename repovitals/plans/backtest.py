"""Walk-forward backtesting of the forecast, using only the commit log.

Cross-validation holds out repositories, but not future data. Here each model is trained only on
data available as of its forecast date and evaluated on the following period.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repovitals.features.commits import with_commit_features_as_of
from repovitals.features.names import COMMIT_FEATURES, KEY_COLUMNS
from repovitals.model.boosting import FULL_CONFIG, Boosting
from repovitals.model.ensemble import repartition_deterministically, with_probability
from repovitals.model.matrix import SentinelValues
from repovitals.model.metrics import roc_auc
from repovitals.operators.columns import union_by_name
from repovitals.session import run_concurrently
from repovitals.sources.storage import scratch_table, store

log = logging.getLogger(__name__)


class BacktestResult(NamedTuple):
    """The stored ``forecasts``, and per date their AUC next to that of the last commit alone."""

    forecasts: DataFrame
    report: DataFrame


def backtest(
    repos: DataFrame,
    commits: DataFrame,
    dates: Sequence[date],
    output: str,
    settings: Boosting = FULL_CONFIG,
) -> BacktestResult:
    """On each date except the first and last, forecast which repositories commit by the next date.

    Each date's model is trained on the ``n_fit`` rows from all earlier dates, whose labels are
    known by then. It outputs ``pred``, the probability of ``committed_next``, from the commit
    features as of that date. Writes ``forecasts`` and ``backtest_report`` to ``output``.
    """
    dates = sorted(set(dates))
    if len(dates) < 3:
        raise ValueError(
            "a backtest needs dates to learn from, to forecast on and to check by"
        )
    if settings.stop_tolerance is not None:
        raise ValueError("a backtest holds out no rows by which a fit could be stopped")
    next_n_commits = F.lead("n_commits").over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("as_of")
    )
    snapshots_df = with_commit_features_as_of(
        repos.select(*KEY_COLUMNS, "repo_url"), commits, dates
    )
    snapshots_df = scratch_table(
        snapshots_df.withColumn("committed_next", next_n_commits > F.col("n_commits"))
    )
    features_df = snapshots_df.withColumn(
        "features", SentinelValues().vector(COMMIT_FEATURES)
    )
    settings = settings.in_session(repos.sparkSession)

    def forecast(as_of: date) -> DataFrame:
        train_df = features_df.filter(F.col("as_of") < as_of)
        train_df = train_df.selectExpr(
            *KEY_COLUMNS, "as_of", "double(committed_next) AS label", "features"
        )
        train_df = repartition_deterministically(
            train_df, [*KEY_COLUMNS, "as_of"], settings.partitions
        )
        test_df = features_df.filter(F.col("as_of") == as_of)
        if n_fit := train_df.count():
            test_df = with_probability(
                settings.classifier().fit(train_df), test_df, "pred"
            )
        else:
            test_df = test_df.withColumn("pred", F.lit(None).cast("double"))
        return test_df.withColumn("n_fit", F.lit(n_fit).cast("long"))

    scored_df = union_by_name(
        run_concurrently(
            repos.sparkSession, [partial(forecast, d) for d in dates[1:-1]]
        )
    )
    output_cols = *KEY_COLUMNS, "as_of", "committed_next", "n_fit", "pred"
    forecasts_df = store(
        scored_df.select(*output_cols, "last_commit_date"), output, "forecasts"
    )
    report_df = store(_build_auc_report(forecasts_df), output, "backtest_report")
    for row in sorted(report_df.collect()):
        log.info("as of %s: AUC %s, and %s by the last commit alone", *row)
    return BacktestResult(forecasts_df.select(*output_cols), report_df)


def _build_auc_report(forecasts_df: DataFrame) -> DataFrame:
    scores_df = forecasts_df.withColumnRenamed("committed_next", "active").selectExpr(
        "as_of",
        "active",
        "stack(2, true, pred, false, last_commit_date) AS (by_model, pred)",
    )
    return (
        roc_auc(scores_df, ["as_of", "by_model"])
        .groupBy("as_of")
        .agg(
            F.expr("max(auc) FILTER (WHERE by_model) AS auc"),
            F.expr("max(auc) FILTER (WHERE NOT by_model) AS last_commit_auc"),
        )
    )
