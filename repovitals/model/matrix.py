"""Encode features as finite doubles, as required by Spark's tree models.

Trees only compare values, so fixed sentinels outside every feature's range lose no information: a
single split separates a sentinel from the real values. Because the sentinels are constants, they
need no pass over the data, and a row's score never depends on other rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.features.names import KEY_COLUMNS, MODEL_FEATURES


@dataclass(frozen=True)
class SentinelValues:
    """Replacement values for positive or negative infinity, and for null or NaN.

    Every feature is a 64-bit count or a ratio of counts, so the defaults are out of range for all.
    """

    infinite: float = 1e30
    missing: float = -2e30

    def finite(self, feature: str) -> Column:
        """Cast a column to double, replacing infinite and missing values with sentinels."""
        clamped = (
            f"greatest(least(double(`{feature}`), {self.infinite}D), {-self.infinite}D)"
        )
        return F.expr(
            f"if({_is_missing(feature)}, {self.missing}D, {clamped}) AS `{feature}`"
        )

    def vector(self, features: Sequence[str]) -> Column:
        """Assemble the given columns into a Spark ML feature vector."""
        return array_to_vector(F.array(*map(self.finite, features)))


def build_model_matrix(
    df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    sentinels: SentinelValues = SentinelValues(),
) -> DataFrame:
    """Select the keys, the label and features as finite doubles, and the names of missing features."""
    missing_names_sql = ", ".join(
        f"if({_is_missing(name)}, '{name}', NULL)" for name in sorted(features)
    )
    return df.select(
        *KEY_COLUMNS,
        F.expr("double(active) AS label"),
        *map(sentinels.finite, features),
        F.expr(f"array_compact(array({missing_names_sql})) AS missing"),
    )


def _is_missing(feature: str) -> str:
    return f"(`{feature}` IS NULL OR isnan(double(`{feature}`)))"
