"""Load the train and test repositories into a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repovitals.sources.inputs import Inputs


def with_repo_url(repos: DataFrame) -> DataFrame:
    """Add ``repo_url`` (``owner/repo``), the join key for commits; null if either part is null."""
    return repos.withColumn("repo_url", F.expr("concat(owner, '/', repo)"))


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test repositories, adding a ``split`` column.

    Test rows have a null label. An id present in both splits produces two rows.
    """
    common_cols = ("repo_id", "owner", "repo")
    return train_df.selectExpr("'train' AS split", *common_cols, "active").union(
        test_df.selectExpr("'test' AS split", *common_cols, "boolean(NULL) AS active")
    )


def load_repos(inputs: Inputs) -> DataFrame:
    """Load all train and test repositories with their split, label and ``repo_url``."""
    return with_repo_url(union_splits(*inputs.read("train_repos", "test_repos")))


def filter_train_split(df: DataFrame) -> DataFrame:
    """Return the rows in the train split."""
    return df.filter("split = 'train'")


def filter_test_split(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter("split = 'test'")
