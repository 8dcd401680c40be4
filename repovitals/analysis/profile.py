"""Data profiling for the repository lists and the feature table.

Features are unpivoted to ``(feature, value)`` rows so that one aggregation profiles all of them.
Booleans are treated as 0 and 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.features.names import ALL_FEATURES, MODEL_FEATURES
from repovitals.functions.scalars import finite_or_null
from repovitals.model.metrics import roc_auc
from repovitals.operators.columns import (
    create_literal_df,
    unpivot_features,
    union_by_name,
    fill_nulls_with_zero,
)
from repovitals.operators.histogram import compute_histograms
from repovitals.operators.ordering import with_running_totals

MISSING_DECILE = -1
PREDICTION_BINS = {"train": 20, "test": 30}


def split_cohorts() -> dict[str, Column]:
    """Return histogram cohort filters for the train and test splits."""
    return {split: F.col("split") == split for split in ("train", "test")}


def label_cohorts() -> dict[str, Column]:
    """Return histogram cohort filters for all labelled, active and inactive rows."""
    active = F.col("active")
    return {"all": active.isNotNull(), "active": active, "inactive": ~active}


def prediction_histogram(scores: DataFrame) -> DataFrame:
    """Compute a histogram of ``pred`` per split, with bin counts from :data:`PREDICTION_BINS`."""
    bins = compute_histograms(scores, ["pred"], split_cohorts(), PREDICTION_BINS)
    return bins.selectExpr("cohort AS split", "bin_no", "lo", "hi", "count AS n_repos")


def describe_string_columns(df: DataFrame) -> DataFrame:
    """Return the non-null count, distinct count and mode of each column, cast to string.

    Ties for the mode are broken by the smallest value.
    """
    strings_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    long_df = strings_df.unpivot([], None, "column_name", "value").dropna()
    columns_df = create_literal_df(
        df.sparkSession, "column_name string", zip(df.columns)
    )
    counts = union_by_name(
        [long_df.groupBy("column_name", "value").count(), columns_df]
    )
    return counts.groupBy("column_name").agg(
        F.expr("coalesce(sum(count), 0) AS n_values"),
        F.expr("count(value) AS n_unique"),
        F.expr(
            "min_by(value, struct(-count, value)) FILTER (WHERE count > 0) AS top_value"
        ),
        F.expr("coalesce(max(count), 0) AS top_count"),
    )


def label_balance(train: DataFrame) -> DataFrame:
    """Return each observed label's count, share and frequency rank. False ranks first on a tie."""
    counts = train.agg(
        F.expr("count_if(active) AS yes"), F.expr("count_if(NOT active) AS no")
    )
    classes = counts.selectExpr(
        "stack(2, true, yes, yes > no, false, no, no >= yes) AS (active, n_repos, leads)",
        "yes + no AS total",
    )
    return classes.filter("n_repos > 0").selectExpr(
        "active", "n_repos", "n_repos / total AS share", "if(leads, 1, 2) AS place"
    )


def feature_summary(df: DataFrame, features: Sequence[str] = ALL_FEATURES) -> DataFrame:
    """Count null, NaN, infinite and finite values per split and feature.

    Summary statistics use only the finite values.
    """
    long_df = unpivot_features(df, ["split"], features)
    long_df = long_df.withColumn("finite", finite_or_null(F.col("value")))
    return long_df.groupBy("split", "feature").agg(
        F.expr("count_if(value IS NULL) AS n_null"),
        F.expr("count_if(isnan(value)) AS n_nan"),
        F.expr("count_if(abs(value) = double('infinity')) AS n_infinite"),
        F.expr("count(finite) AS n_finite"),
        F.expr("min(finite) AS min_value"),
        F.expr("max(finite) AS max_value"),
        F.expr("avg(finite) AS mean_value"),
        F.expr("stddev_samp(finite) AS std_value"),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over rows where both are finite.

    The result is null if either column is constant. Pairs are aggregated map-side, so each task
    shuffles one row per pair.
    """
    names = sorted(columns)
    value_array = F.expr(f"array({', '.join(f'double(`{name}`)' for name in names)})")
    vectors = df.select(F.transform(value_array, finite_or_null).alias("values"))
    index_pairs = list(combinations(range(len(names)), 2))
    pair_structs = ", ".join(f"struct({a} AS a, {b} AS b)" for a, b in index_pairs)
    pair_values = vectors.selectExpr(
        "values", f"inline(array({pair_structs}))"
    ).selectExpr(
        "a",
        "b",
        "if(values[b] IS NULL, NULL, values[a]) AS x",
        "if(values[a] IS NULL, NULL, values[b]) AS y",
    )
    all_pairs = create_literal_df(df.sparkSession, "a int, b int", index_pairs)
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    pair_stats = (
        union_by_name([pair_values, all_pairs])
        .groupBy("a", "b")
        .agg(
            F.expr("count(x) AS n_rows"),
            F.expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
            F.expr(f"{pearson} AS pearson"),
        )
    )
    name_array = F.lit(names)
    return pair_stats.select(
        name_array[F.col("a")].alias("feature_a"),
        name_array[F.col("b")].alias("feature_b"),
        "n_rows",
        F.expr("if(varies, greatest(-1, least(pearson, 1)), NULL) AS correlation"),
    )


def split_drift(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between train and test for each feature."""
    conditions = {
        "n_train": "split = 'train' AND value IS NOT NULL",
        "n_test": "split = 'test' AND value IS NOT NULL",
        "train_missing": "split = 'train' AND value IS NULL",
        "test_missing": "split = 'test' AND value IS NULL",
    }
    counts = _counts_by_value(df, "split", features, conditions)
    cumulative_df = with_running_totals(
        counts, ["value"], ["n_train", "n_test"], by=["feature"]
    )
    train_cdf = "try_divide(n_train_before + n_train, n_train_total)"
    test_cdf = "try_divide(n_test_before + n_test, n_test_total)"
    drift = cumulative_df.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in conditions),
        F.expr(f"max(abs({train_cdf} - {test_cdf})) AS distance"),
    )
    return _fill_missing_features(drift, features, zeros=list(conditions))


def single_feature_auc(
    train: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Compute the exact univariate ROC AUC of each feature, ignoring missing values."""
    scores = unpivot_features(train, ["active"], features).withColumnRenamed(
        "value", "pred"
    )
    return _fill_missing_features(
        roc_auc(scores, ["feature"]), features, ["n_active", "n_inactive"]
    )


def active_rate_by_decile(
    train: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute the fraction of active rows in each exact decile of each feature.

    Tied values fall in the same decile. Null and NaN are assigned to :data:`MISSING_DECILE`.
    """
    conditions = {"n_repos": "true", "n_active": "active", "known": "value IS NOT NULL"}
    counts = _counts_by_value(train, "active", features, conditions)
    cumulative_df = with_running_totals(counts, ["value"], ["known"], by=["feature"])
    decile = (
        f"if(value IS NULL, {MISSING_DECILE}, int(10 * known_before DIV known_total))"
    )
    return cumulative_df.groupBy("feature", F.expr(f"{decile} AS decile")).agg(
        F.expr("sum(n_repos) AS n_repos"),
        F.expr("sum(n_active) AS n_active"),
        F.expr("sum(n_active) / sum(n_repos) AS active_rate"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )


def _counts_by_value(
    df: DataFrame, key: str, features: Sequence[str], conditions: dict[str, str]
) -> DataFrame:
    """Count the rows that meet each condition, per feature and value. NaN is treated as null."""
    long_df = unpivot_features(df, [key], features).withColumn(
        "value", F.expr("nanvl(value, NULL)")
    )
    count_aggs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    return long_df.groupBy("feature", "value").agg(*count_aggs)


def _fill_missing_features(
    stats_df: DataFrame, features: Sequence[str], zeros: list[str]
) -> DataFrame:
    all_features = create_literal_df(
        stats_df.sparkSession, "feature string", zip(features)
    )
    return fill_nulls_with_zero(all_features.join(stats_df, "feature", "left"), zeros)
