"""Fit, score, save and load an ensemble with one boosted-tree model per fold."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repovitals.features.names import KEY_COLUMNS, MODEL_FEATURES
from repovitals.features.repos import filter_test_split, filter_train_split
from repovitals.model.boosting import FULL_CONFIG, Boosting
from repovitals.model.folds import Folds
from repovitals.model.matrix import SentinelValues
from repovitals.operators.columns import union_by_name
from repovitals.session import run_concurrently
from repovitals.sources import files
from repovitals.sources.schemas import require_columns
from repovitals.sources.storage import checkpoint_df, recover_output, replacing

_METADATA_FILE = "_ensemble.json"
_HIGH_ROWS_PER_TASK = 5_000_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ensemble:
    """Fitted models and their training configuration. Model ``k`` holds out fold ``k``."""

    models: tuple[GBTClassificationModel, ...]
    features: tuple[str, ...]
    folds: Folds = Folds()
    markers: SentinelValues = SentinelValues()
    settings: Boosting = FULL_CONFIG

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        settings: Boosting = FULL_CONFIG,
        folds: Folds = Folds(),
    ) -> Ensemble:
        """Fit the models concurrently. ``train_df`` is read twice, so persist or checkpoint it."""
        unfitted = cls(
            (),
            tuple(features),
            folds,
            settings=settings.in_session(train_df.sparkSession),
        )
        return unfitted.fitted_on(unfitted.fitting_rows(train_df))

    def fitted_on(self, df: DataFrame) -> Ensemble:
        """Fit the models on the output of :meth:`fitting_rows`, which can be reused across fits."""
        return replace(
            self, models=tuple(fit_folds(df, self.settings, range(self.folds.count)))
        )

    def fitting_rows(self, train_df: DataFrame) -> DataFrame:
        """Prepare each row's fold, label and feature vector for :func:`fit_folds`."""
        df = self.folds.assign(self.vectorised(train_df))
        df = df.selectExpr("repo_id", "fold", "double(active) AS label", "features")
        fold_sizes = [size for _, size in df.groupBy("fold").count().collect()]
        if len(fold_sizes) < 2:
            raise ValueError(
                "too few training rows: some fold has nothing to be fitted on"
            )
        partitions = self.settings.in_session(train_df.sparkSession).partitions
        if sum(fold_sizes) > _HIGH_ROWS_PER_TASK * partitions:
            log.warning(
                "fitting %d rows will be slow unless partitions is raised",
                sum(fold_sizes),
            )
        return repartition_deterministically(df, ["repo_id"], partitions)

    @property
    def member_columns(self) -> list[str]:
        """The names of the per-model score columns added by :meth:`predict`."""
        return [f"pred_{fold}" for fold in range(len(self.models))]

    def vectorised(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column used as model input."""
        require_columns("the feature table", df.columns, self.features)
        return df.withColumn("features", self.markers.vector(self.features))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each model's probability of staying active, ``pred_<k>``, and their mean, ``pred``.

        Requires no shuffle and supports streaming DataFrames.
        """
        pred_cols = self.member_columns
        scored_df = self.vectorised(df)
        for model, pred_col in zip(self.models, pred_cols):
            scored_df = with_probability(model, scored_df, pred_col)
        mean = F.expr(f"({' + '.join(pred_cols)}) / {len(pred_cols)}")
        return scored_df.withColumn("pred", mean).drop("features")

    def out_of_fold(self, train_df: DataFrame) -> DataFrame:
        """Add each row's ``fold`` and its out-of-fold prediction, ``pred``."""
        return self.held_out_scores(self.vectorised(self.folds.assign(train_df)))

    def held_out_scores(self, df: DataFrame) -> DataFrame:
        """Like :meth:`out_of_fold`, for rows that already have ``fold`` and ``features``."""
        return union_by_name(
            with_probability(model, df.filter(f"fold = {fold}"), "pred")
            for fold, model in enumerate(self.models)
        ).drop("features")

    def with_scores(self, features_df: DataFrame) -> DataFrame:
        """Add ``fold`` and ``pred``: out-of-fold for train rows, the ensemble mean for test rows."""
        test_df = self.predict(filter_test_split(features_df)).drop(
            *self.member_columns
        )
        return union_by_name(
            [self.out_of_fold(filter_train_split(features_df)), test_df]
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return the key, fold, label and score columns from :meth:`with_scores`."""
        return self.with_scores(features_df).select(
            *KEY_COLUMNS, "fold", "active", "pred"
        )

    def save(self, spark: SparkSession, folder: str, name: str = "models") -> str:
        """Save everything needed for scoring to ``folder/name``, and return that path."""
        metadata = {
            "features": self.features,
            "folds": asdict(self.folds),
            "markers": asdict(self.markers),
            "settings": asdict(self.settings),
        }
        with replacing(spark, folder, name) as path:
            save_tasks = [
                partial(model.save, f"{path}/fold={k}")
                for k, model in enumerate(self.models)
            ]
            run_concurrently(spark, save_tasks)
            files.write_json(spark, f"{path}/{_METADATA_FILE}", metadata)
        return f"{folder}/{name}"

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        """Load the output of :meth:`save`. The metadata file, written last, marks it as complete."""
        metadata = files.read_json(
            spark, f"{recover_output(spark, path)}/{_METADATA_FILE}"
        )
        if metadata is None:
            raise FileNotFoundError(f"there is no complete set of models in {path}")
        folds = Folds(**metadata["folds"])
        load_tasks = [
            partial(GBTClassificationModel.load, f"{path}/fold={fold}")
            for fold in range(folds.count)
        ]
        models = tuple(run_concurrently(spark, load_tasks))
        sentinels = SentinelValues(**metadata["markers"])
        settings = Boosting(**metadata["settings"])
        return cls(models, tuple(metadata["features"]), folds, sentinels, settings)


def fit_folds(
    df: DataFrame, settings: Boosting, folds: Iterable[int]
) -> list[GBTClassificationModel]:
    """Concurrently fit one model per given fold, training each on all the other folds."""
    fit_tasks = [partial(settings.fit, df, F.col("fold") == fold) for fold in folds]
    return run_concurrently(df.sparkSession, fit_tasks)


def apply_model(
    model: GBTClassificationModel,
    df: DataFrame,
    probability: str = "",
    leaves: str = "",
) -> DataFrame:
    """Apply a model, adding only the requested outputs as vector columns."""
    output_cols = {
        model.probabilityCol: probability,
        model.leafCol: leaves,
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    return model.transform(df, output_cols)


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], partitions: int
) -> DataFrame:
    """Repartition, sort and checkpoint so that partitioning and row order depend only on the key.

    Boosting samples rows by position, so this makes the models independent of input order, cluster
    size and executor loss.
    """
    return checkpoint_df(
        df.repartition(partitions, *key_cols).sortWithinPartitions(*key_cols)
    )


def with_probability(
    model: GBTClassificationModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the model's positive-class probability as ``output_col``."""
    return apply_model(model, df, probability=output_col).withColumn(
        output_col, vector_to_array(output_col)[1]
    )
