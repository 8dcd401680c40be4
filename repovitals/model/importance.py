"""Split-count feature importance, per fold model and aggregated across folds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repovitals.model.boosting import split_counts
from repovitals.model.ensemble import Ensemble
from repovitals.operators.columns import create_literal_df
from repovitals.session import run_concurrently

_BOX_PLOT_QUANTILES = {
    "min_importance": 0,
    "q1": 0.25,
    "median_importance": 0.5,
    "q3": 0.75,
    "max_importance": 1,
}


def importance_by_fold(spark: SparkSession, ensemble: Ensemble) -> DataFrame:
    """Return the split count per fold (1-based) and feature, with each model's tree and leaf counts."""
    rows = []
    counts = run_concurrently(
        spark, [partial(split_counts, spark, m) for m in ensemble.models]
    )
    for fold_no, (model, splits) in enumerate(zip(ensemble.models, counts), start=1):
        n_trees = model.getNumTrees
        n_leaves = model.totalNumNodes - splits.total()
        for feature_index, feature in enumerate(ensemble.features):
            rows.append((fold_no, feature, splits[feature_index], n_trees, n_leaves))
    schema = (
        "fold_no int, feature string, importance bigint, n_trees int, n_leaves bigint"
    )
    return create_literal_df(spark, schema, rows)


def importance_ranking(importance_df: DataFrame) -> DataFrame:
    """Rank features by total importance, breaking ties by name, and add a five-number summary."""
    totals_df = importance_df.groupBy("feature").agg(
        F.expr(
            "sort_array(collect_list(struct(fold_no, importance))).importance AS by_fold"
        ),
        F.expr("sum(importance) AS total"),
        *(
            F.percentile("importance", float(quantile)).alias(name)
            for name, quantile in _BOX_PLOT_QUANTILES.items()
        ),
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(-F.col("total"), *totals_df.columns))
    )
    ranked_df = totals_df.select(F.posexplode(sorted_rows).alias("position", "row"))
    return ranked_df.selectExpr("row.*", "position + 1 AS place").select(
        "feature", "by_fold", "total", "place", *_BOX_PLOT_QUANTILES
    )
