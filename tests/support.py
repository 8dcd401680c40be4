"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from repovitals.sources.schemas import EXPORT_SCHEMAS

_ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "boolean": "bool",
    "double": "float64",
}


def get_data_folder(scale_factor: str) -> str:
    """Return the path of the generated dataset for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def write_export(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the named table's export schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in EXPORT_SCHEMAS[table].items()]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_exports(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all seven exports; any missing from ``tables`` are written with no rows."""
    for table in EXPORT_SCHEMAS:
        write_export(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder of exports and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in EXPORT_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""

    def normalise_value(value: object) -> object:
        if isinstance(value, datetime):
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    return [
        tuple(map(normalise_value, row.values())) for row in df.toArrow().to_pylist()
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match, ignoring order and float rounding error. NaN equals only NaN."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame's column names and rows match the DuckDB query result."""
    columns, rows = run_sql(folder, sql)
    assert actual.columns == columns, f"{actual.columns} != {columns}"
    assert_rows_equal(actual, rows)


def pairwise_auc(scores: Iterable[tuple[bool, float]]) -> float | None:
    """Compute the AUC over all positive-negative pairs, or return None if a class is missing."""
    scores = list(scores)
    positives = [score for label, score in scores if label]
    negatives = [score for label, score in scores if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def trapezoid_area(points: Iterable[tuple[float, float]]) -> float:
    """Return the area under a non-decreasing curve through the origin and ``(x, y)`` points."""
    return sum(
        (x1 - x0) * (y1 + y0) / 2
        for (x0, y0), (x1, y1) in pairwise(sorted([(0, 0), *points]))
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
