"""Classification metrics for a ``pred`` column against the boolean label ``active``.

Ranking metrics first aggregate label counts per distinct score, so ties cause no skew, and then
range-partition the scores. No single task has to sort or sum all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.operators.columns import create_literal_df, fill_nulls_with_zero
from repovitals.operators.ordering import (
    RANGE_COL,
    partition_by_range,
    with_running_totals,
    exclusive_running_sum,
    top_k,
)

THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15
POOLED_FOLD = -1
# Features reported alongside the worst predictions for error analysis.
ERROR_CONTEXT_COLUMNS = ("n_commits", "last_commit_date", "n_stars", "n_issues")

_SKETCHES_PER_MERGE = 256


def cross_entropy() -> Column:
    """Return the negative natural log of the probability predicted for each row's true label."""
    return F.expr(f"-ln(greatest(if(active, pred, 1 - pred), {MIN_PROBABILITY}D))")


def is_misclassified(threshold: float = THRESHOLD) -> Column:
    """Return 1 for misclassified rows and 0 otherwise. Scores above the threshold predict active."""
    return F.expr(f"double((pred > {threshold}D) != active)")


def loss_and_error(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, log loss, error rate and accuracy, overall or per group."""
    return scores_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_repos"),
        F.avg(cross_entropy()).alias("log_loss"),
        F.avg(is_misclassified()).alias("error_rate"),
        F.avg(1 - is_misclassified()).alias("accuracy"),
    )


def confusion_matrix(scores_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Count the rows for each of the four combinations of true and predicted label."""
    cells_sql = ", ".join(
        f"""struct({active} AS active, {predicted} AS predicted,
            count_if(active = {active} AND (pred > {threshold}D) = {predicted}) AS n_repos)"""
        for active in (False, True)
        for predicted in (False, True)
    )
    return scores_df.agg(F.expr(f"array({cells_sql}) AS cells")).select(
        F.inline("cells")
    )


def roc_auc(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC and the class counts, overall or per group.

    The AUC is the fraction of (active, inactive) pairs in which the active row scores higher, with
    ties counting as half. It is null if either class is absent. Null and NaN scores are ignored.
    """
    return _auc_from_counts(_count_labels_by_score(scores_df, group_cols), group_cols)


def approx_roc_auc(scores_df: DataFrame, max_error: float = 0.005) -> DataFrame:
    """Approximate the ROC AUC to within ``max_error`` in a single pass, without sorting the input.

    Within each group of 256 input partitions, each class is summarized by k evenly spaced quantiles
    from a sketch. This shifts its CDF by at most 1 / 2k plus the sketch's rank error, regardless of
    ties and outliers. The AUC error is bounded by the sum of the two classes' shifts.
    """
    n_quantiles = round(2 / max_error)
    percentiles_sql = (
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    grouped_df = _filter_scored_rows(scores_df).withColumn(
        "group", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    )
    sketches_df = grouped_df.groupBy("group", "active").agg(
        F.expr("count(*) AS size"),
        F.expr(
            f"percentile_approx(pred, {percentiles_sql}, {round(50 / max_error)}) AS quantiles"
        ),
    )
    # Weight each quantile by its full group size: the sums stay integral and the AUC is unchanged.
    weighted_df = sketches_df.selectExpr(
        "explode(quantiles) AS pred",
        "if(active, size, 0) AS n_active",
        "if(active, 0, size) AS n_inactive",
    )
    return _auc_from_counts(
        weighted_df.groupBy("pred").agg(*_class_count_aggs())
    ).selectExpr(
        f"n_active DIV {n_quantiles} AS n_active",
        f"n_inactive DIV {n_quantiles} AS n_inactive",
        "auc AS approx_auc",
    )


def roc_curve(scores_df: DataFrame) -> DataFrame:
    """Return the origin plus one ROC point per distinct score, used as an inclusive threshold."""
    count_cols = ["n_active", "n_inactive"]
    cumulative_df = with_running_totals(
        _count_labels_by_score(scores_df), [F.desc("pred")], count_cols
    )
    points_df = cumulative_df.selectExpr(
        "double(pred) AS threshold",
        "n_active_before + n_active AS tp",
        "n_inactive_before + n_inactive AS fp",
        "n_active_total",
        "n_inactive_total",
    )
    origin_df = cumulative_df.agg(*_class_count_aggs()).selectExpr(
        "double(NULL)", "0L", "0L", *count_cols
    )
    return points_df.union(origin_df).selectExpr(
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, n_active_total) AS tpr",
        "try_divide(fp, n_inactive_total) AS fpr",
    )


def build_fold_report(scores_df: DataFrame, n_folds: int) -> DataFrame:
    """Report counts, AUC, log loss and error rate of stored out-of-fold scores, per fold and pooled.

    The pooled row has fold :data:`POOLED_FOLD`. Its AUC is computed over all scores together.
    """
    exploded_df = scores_df.withColumn(
        "fold", F.expr(f"explode(array(fold, {POOLED_FOLD}))")
    )
    folds_df = create_literal_df(
        scores_df.sparkSession, "fold int", zip([POOLED_FOLD, *range(n_folds)])
    )
    report_df = folds_df.join(loss_and_error(exploded_df, ["fold"]), "fold", "left")
    report_df = report_df.join(roc_auc(exploded_df, ["fold"]), "fold", "left")
    return fill_nulls_with_zero(report_df, ["n_repos", "n_active"]).select(
        "fold", "n_repos", "n_active", "auc", "log_loss", "error_rate"
    )


def worst_predictions(scores_df: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` rows per label by absolute error (``miss``), with their rank (``place``)."""
    return top_k(
        _with_absolute_error(scores_df),
        ["active"],
        [F.desc("miss"), F.asc("repo_id")],
        k,
    )


def get_worst_predictions_with_context(scores_df: DataFrame) -> DataFrame:
    """Return :func:`worst_predictions` with repo URLs and any available ``ERROR_CONTEXT_COLUMNS``."""
    context_cols = [name for name in ERROR_CONTEXT_COLUMNS if name in scores_df.columns]
    base_cols = "active", "place", "repo_id", "repo_url", "pred", "miss"
    return worst_predictions(scores_df).select(*base_cols, *context_cols)


def rank_prediction_errors(scores_df: DataFrame) -> DataFrame:
    """Rank all rows as in :func:`worst_predictions`, with no limit on the row count."""
    errors_df = _with_absolute_error(scores_df).withColumn("row", F.lit(1))
    ranked_df = with_running_totals(
        errors_df, [F.desc("miss"), F.asc("repo_id")], ["row"], ["active"]
    )
    return ranked_df.select(
        *scores_df.columns, "miss", F.expr("row_before + 1 AS place")
    )


def auc_from_ranges(
    range_stats_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`roc_auc` from the class counts and ``wins_within`` of consecutive score ranges."""
    totals_df = range_stats_df.groupBy(*group_cols).agg(
        *_class_count_aggs(),
        F.expr("sum(wins_within) AS wins_within"),
        F.expr(
            f"sort_array(collect_list(struct({RANGE_COL}, n_active, n_inactive))) AS ranges"
        ),
    )
    # There is at most one range per shuffle partition. Its active rows outrank all earlier ranges.
    cross_range_wins_sql = """aggregate(
        ranges,
        struct(0D AS wins, 0D AS below),
        (sums, next) -> struct(
            sums.wins + next.n_active * sums.below AS wins, sums.below + next.n_inactive AS below)
    ).wins"""
    auc_sql = f"try_divide(wins_within + {cross_range_wins_sql}, double(n_active) * n_inactive) AS auc"
    return totals_df.selectExpr(*group_cols, "n_active", "n_inactive", auc_sql)


def _auc_from_counts(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    partition_cols = [*group_cols, RANGE_COL]
    counts_df = partition_by_range(counts_df, [*group_cols, "pred"])
    range_stats_df = (
        counts_df.withColumn(
            "below", exclusive_running_sum("n_inactive", partition_cols, ["pred"])
        )
        .groupBy(*partition_cols)
        .agg(
            *_class_count_aggs(),
            F.expr("sum(n_active * (below + n_inactive / 2)) AS wins_within"),
        )
    )
    return auc_from_ranges(range_stats_df, group_cols)


def _with_absolute_error(scores_df: DataFrame) -> DataFrame:
    return scores_df.withColumn("miss", F.expr("if(active, 1 - pred, pred)"))


def _filter_scored_rows(scores_df: DataFrame) -> DataFrame:
    return scores_df.dropna(subset=["active", "pred"])


def _count_labels_by_score(
    scores_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    count_aggs = F.expr("count_if(active) AS n_active"), F.expr(
        "count_if(NOT active) AS n_inactive"
    )
    return _filter_scored_rows(scores_df).groupBy(*group_cols, "pred").agg(*count_aggs)


def _class_count_aggs() -> list[Column]:
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n_active", "n_inactive")
    ]
