"""A baseline that needs no training: repositories with a more recent last commit score higher."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repovitals.features.commits import commit_totals, with_commit_metrics
from repovitals.functions.times import SECONDS_PER_DAY, Recency, utc_midnight

EVEN_ODDS_DAYS = 90


def with_last_commit(repos: DataFrame, commits: DataFrame) -> DataFrame:
    """Add only ``last_commit_date``, which requires just two columns of the commit log."""
    last_commit_df = commit_totals(commits).select("repo_url", "last_commit_date")
    return with_commit_metrics(repos, last_commit_df)


def with_baseline_prediction(
    repos: DataFrame, commits: DataFrame, recency: Recency = Recency()
) -> DataFrame:
    """Add ``pred``, which decays with last commit age: 1 at zero, 0.5 at :data:`EVEN_ODDS_DAYS`."""
    as_of_ts = utc_midnight(recency.as_of).timestamp()
    age = F.greatest(as_of_ts - F.col("last_commit_date"), F.lit(0.0))
    scale = EVEN_ODDS_DAYS * SECONDS_PER_DAY
    return with_last_commit(repos, commits).withColumn("pred", scale / (scale + age))
