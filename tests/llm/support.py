"""Shared test data builders and brute-force helpers for the corpus operator tests."""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repovitals.llm.sql import load_statement
from repovitals.operators.columns import create_literal_df
from tests.support import assert_rows_equal

# Names the operators use for intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "record",
    "removed",
    "row",
    "more",
    "spanned",
    "duplicate",
    "word",
    "_salt",
    "a.b",
)


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a corpus DataFrame from ``(doc_id, text)`` rows."""
    return create_literal_df(spark, "doc_id long, text string", rows).coalesce(3)


def add_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with intermediate or output columns, each set to its own name."""
    return docs.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_names)}
    )


def clashes_are_kept(row: dict) -> bool:
    """Check that ``CONFLICTING_COLUMNS`` still hold the values from :func:`add_conflicting_columns`."""
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def records(table: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return table.toArrow().to_pylist()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random lowercase words, nearly all of them distinct."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 12)))
        for _ in range(count)
    ]


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest index in its connected component by checking all pairs."""
    labels: dict[int, int] = {}
    for start in range(num_nodes):
        frontier = [start]
        while frontier:
            if (current := frontier.pop()) not in labels:
                labels[current] = start
                frontier += (
                    n
                    for n in range(num_nodes)
                    if n not in labels and has_edge(current, n)
                )
    return [labels[node] for node in range(num_nodes)]


def assert_matches_sql_file(actual: DataFrame, folder: str, query_name: str) -> None:
    """Assert that a DataFrame matches the result of running a packaged SQL file in DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(load_statement(query_name))
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())
