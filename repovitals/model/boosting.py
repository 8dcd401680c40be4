"""Configuration for Spark ML's gradient-boosted trees, and helpers for fitted models."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession

from repovitals.model.trees import read_trees
from repovitals.session import get_int_setting, is_local, total_cores

PARTITIONS_SETTING = "spark.repovitals.boosting.partitions"
# Folds are trained concurrently, so this many tasks per fold saturate a workstation.
LOCAL_PARTITIONS = 2
# Each task shuffles a histogram of all features for every tree node, regardless of its row count.
# Below this many rows, the shuffle takes longer than building the histogram.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for one model. Defaults are for a full training run; depth 5 means 32 leaves.

    ``partitions`` is the number of training tasks; allow about a million rows per task. If unset,
    :meth:`in_session` resolves it when training starts. Rows are sampled within partitions, so like
    ``seed`` it affects the trees and is saved with the model.

    With ``stop_tolerance``, Spark monitors the loss on the held-out fold and stops at the first
    round whose relative improvement is below the tolerance; 0 stops when the loss increases. The
    out-of-fold AUC is then slightly optimistic, because the same fold selected the number of rounds.
    """

    rounds: int = 2000
    learning_rate: float = 0.01
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    bins: int = 255
    seed: int = 0
    partitions: int | None = None
    stop_tolerance: float | None = None

    def in_session(self, spark: SparkSession, n_rows: int | None = None) -> Boosting:
        """Return this config with ``partitions``, if unset, read from :data:`PARTITIONS_SETTING`.

        Without that setting, use one task per core on a cluster or :data:`LOCAL_PARTITIONS` locally.
        Given ``n_rows``, cap that at one task per :data:`ROWS_PER_TASK` rows or
        :data:`LOCAL_PARTITIONS`, whichever is larger.
        """
        if self.partitions is not None:
            return self
        n_tasks = LOCAL_PARTITIONS if is_local(spark) else total_cores(spark)
        if n_rows is not None:
            n_tasks = min(
                n_tasks, max(LOCAL_PARTITIONS, math.ceil(n_rows / ROWS_PER_TASK))
            )
        return replace(
            self, partitions=get_int_setting(spark, PARTITIONS_SETTING, n_tasks)
        )

    def fit(self, rows: DataFrame, held_out: Column) -> GBTClassificationModel:
        """Fit a model on the rows that are not ``held_out``."""
        if self.stop_tolerance is None:
            return self.classifier().fit(rows.filter(~held_out))
        estimator = self.classifier().setParams(
            validationIndicatorCol="held_out", validationTol=float(self.stop_tolerance)
        )
        return estimator.fit(rows.withColumn("held_out", held_out))

    def classifier(self) -> GBTClassifier:
        """Build an estimator for the ``features`` and ``label`` columns, without early stopping."""
        return GBTClassifier(
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_rows_per_leaf,
            subsamplingRate=self.row_fraction,
            featureSubsetStrategy=str(float(self.feature_fraction)),
            maxBins=self.bins,
            seed=self.seed,
        )


FULL_CONFIG = Boosting()
STARTER_CONFIG = Boosting(
    rounds=100, learning_rate=0.1, row_fraction=1.0, feature_fraction=1.0
)
# Each level of each tree is a Spark job. The first tree has full weight regardless of the learning
# rate, so a few rounds at a higher rate approximate the full model in a fraction of the time.
QUICK_CONFIG = Boosting(rounds=10, learning_rate=0.1)
# Runs up to 2,000 rounds, stopping at the first that increases the validation loss.
EARLY_STOPPING_CONFIG = Boosting(learning_rate=0.1, stop_tolerance=0)


def split_counts(spark: SparkSession, model: GBTClassificationModel) -> Counter[int]:
    """Count the splits on each feature index across all trees."""
    nodes = (node for tree in read_trees(spark, model) for node in tree.walk())
    return Counter(node.feature for node in nodes if node.children)


def get_leaf_margins(
    spark: SparkSession, model: GBTClassificationModel
) -> list[list[float]]:
    """Return each leaf's contribution to the log-odds, per tree and ordered by leaf index."""
    # Spark's tree outputs sum to half the log-odds.
    return [
        [2 * weight * node.prediction for node in tree.walk() if not node.children]
        for tree, weight in zip(
            read_trees(spark, model), model.treeWeights, strict=True
        )
    ]


def truncate_model(
    spark: SparkSession, model: GBTClassificationModel, rounds: int
) -> GBTClassificationModel:
    """Keep the first ``rounds`` trees. Uses the JVM constructor, which PySpark does not expose."""
    java_model = model._java_obj
    ml = spark._jvm.org.apache.spark.ml
    trees = spark.sparkContext._gateway.new_array(
        ml.regression.DecisionTreeRegressionModel, rounds
    )
    spark._jvm.System.arraycopy(java_model.trees(), 0, trees, 0, rounds)
    weights = spark._jvm.java.util.Arrays.copyOf(java_model.treeWeights(), rounds)
    truncated = ml.classification.GBTClassificationModel(
        model.uid, trees, weights, model.numFeatures, model.numClasses
    )
    return GBTClassificationModel(truncated)
