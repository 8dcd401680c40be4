"""Cross-validation folds, derived from ``repo_id`` and a seed and independent of row order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repovitals.functions.hashing import md5_bucket, random_sort_key
from repovitals.operators.ordering import with_running_totals


@dataclass(frozen=True)
class Folds:
    """Assigns repositories to folds numbered from 0."""

    count: int = 4
    seed: int = 34

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError(
                f"cross-validation needs at least 2 folds, not {self.count}"
            )

    def assign(self, repos: DataFrame) -> DataFrame:
        """Add ``fold`` by hashing ``repo_id``.

        Folds are only roughly equal in size, but assignments stay stable as the data grows.
        """
        return repos.withColumn("fold", md5_bucket("repo_id", self.count, self.seed))

    def deal(self, repos: DataFrame) -> DataFrame:
        """Add ``fold`` round-robin in seeded random order, so fold sizes differ by at most one."""
        sort_keys = [random_sort_key("repo_id", self.seed), "repo_id"]
        ranked_df = with_running_totals(
            repos.withColumn("card", F.lit(1)), sort_keys, ["card"]
        )
        return ranked_df.select(
            *repos.columns, F.expr(f"int(card_before % {self.count}) AS fold")
        )

    def sizes(self, repos: DataFrame) -> DataFrame:
        """Count total and active training and validation rows for each fold from :meth:`assign`."""

        def build_counts_sql(fold: int) -> str:
            return f"""struct(
                {fold} AS fold,
                count_if(fold != {fold}) AS n_fit,
                count_if(fold = {fold}) AS n_valid,
                count_if(fold != {fold} AND active) AS n_fit_active,
                count_if(fold = {fold} AND active) AS n_valid_active)"""

        fold_counts = F.array(
            *(F.expr(build_counts_sql(fold)) for fold in range(self.count))
        )
        return (
            self.assign(repos).agg(fold_counts.alias("folds")).select(F.inline("folds"))
        )
