"""Data quality checks on the raw exports, to run before any downstream processing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.features.commits import commit_links
from repovitals.features.metadata import FILE_LIST, STAR_LIST
from repovitals.functions.lists import STRING_LIST
from repovitals.functions.times import iso_time, plain_time
from repovitals.operators.columns import create_literal_df, union_by_name


def _parse_failure_check(parse: Callable[[Column], Column]) -> Callable[[str], Column]:
    return lambda column: F.isnotnull(column) & parse(F.col(column)).isNull()


# String columns with a required format, each mapped to a predicate that flags malformed values.
_MALFORMED_CHECKS: dict[str, dict[str, Callable[[str], Column]]] = {
    "commits": {
        "author_date": _parse_failure_check(plain_time),
        "parent": STRING_LIST.is_unreadable,
        "repo_names": STRING_LIST.is_unreadable,
    },
    "issues": {"closed_at": _parse_failure_check(iso_time)},
    "repo_meta": {"stars": STAR_LIST.is_unreadable, "files": FILE_LIST.is_unreadable},
}


class _ValidationCheck(NamedTuple):
    """One row of the validation report. ``n_failed`` and ``n_rows`` are SQL aggregates."""

    table: str
    column: str
    name: str
    n_failed: str
    n_rows: str = "count(*)"


def is_malformed(table: str) -> Column:
    """Return a predicate for rows of ``table`` with an unparseable value. Nulls are valid."""
    conditions = (
        predicate(name) for name, predicate in _MALFORMED_CHECKS[table].items()
    )
    return reduce(or_, conditions)


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            f"{len(df.columns)} AS n_columns",
        )
        for name, df in tables.items()
    )


def validation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count failing rows per check across the seven exports, including checks with no failures.

    The checks are ``null`` for every column, ``repeated`` for each table's id, ``unreadable`` for
    timestamps and lists, ``in_train`` for test ids, and ``unmatched`` between the test list and the
    submission template.
    """
    reports = [_validate_table(name, df) for name, df in tables.items()]
    return union_by_name([*reports, _validate_repo_lists(tables)])


def _validate_table(table: str, df: DataFrame) -> DataFrame:
    """Validate a table in two scans: all columns without a shuffle, then a shuffle of ids only."""
    predicates = _MALFORMED_CHECKS.get(table, {})
    flagged_df = df.withColumns(
        {f"bad_{name}": predicate(name) for name, predicate in predicates.items()}
    )
    column_checks = [
        _ValidationCheck(table, name, "null", f"count_if({name} IS NULL)")
        for name in df.columns
    ]
    column_checks += [
        _ValidationCheck(table, name, "unreadable", f"count_if(bad_{name})")
        for name in predicates
    ]
    key = df.columns[0]
    duplicate_check = _ValidationCheck(
        table, key, "repeated", f"count(*) - count(DISTINCT struct({key}))"
    )
    return _run_checks(flagged_df, column_checks).union(
        _run_checks(df, [duplicate_check])
    )


def _validate_repo_lists(tables: Mapping[str, DataFrame]) -> DataFrame:
    train, test, template = table_names = (
        "train_repos",
        "test_repos",
        "submission_template",
    )
    ids = union_by_name(
        tables[name].selectExpr("repo_id", f"1 AS {name}") for name in table_names
    )
    counts_by_id = ids.groupBy("repo_id").agg(
        *(F.count(name).alias(name) for name in table_names)
    )

    def make_check(table: str, name: str, failure_condition: str) -> _ValidationCheck:
        n_failed = f"sum({table}) FILTER (WHERE {failure_condition})"
        return _ValidationCheck(
            table, "repo_id", name, n_failed, n_rows=f"sum({table})"
        )

    checks = [
        make_check(test, "in_train", f"{train} > 0"),
        make_check(test, "unmatched", f"{template} = 0"),
        make_check(template, "unmatched", f"{test} = 0"),
    ]
    return _run_checks(counts_by_id, checks)


def _run_checks(df: DataFrame, checks: Sequence[_ValidationCheck]) -> DataFrame:
    check_structs = ", ".join(f"""struct('{check.table}' AS table_name,
            '{check.column}' AS column_name,
            '{check.name}' AS check_name,
            coalesce({check.n_rows}, 0) AS n_rows,
            coalesce({check.n_failed}, 0) AS n_failed)""" for check in checks)
    return df.selectExpr(f"inline(array({check_structs}))")


def join_coverage(
    repos: DataFrame,
    meta: DataFrame,
    commits: DataFrame,
    issues: DataFrame,
    pulls: DataFrame,
) -> DataFrame:
    """Count unmatched records and join keys per source, and repositories missing from each source.

    Sources and repositories are unioned and counted by key in one aggregation to avoid join skew.
    """
    sources = {
        "repo_meta": (meta, "repo_id"),
        "commits": (commit_links(commits), "repo_url"),
        "issues": (issues, "repo_id"),
        "pulls": (pulls, "repo_id"),
    }
    tagged_dfs = [
        create_literal_df(repos.sparkSession, "source_name string", zip(sources))
    ]
    for name, (source_df, join_key) in sources.items():
        key_exprs = f"'{name}' AS source_name", f"{join_key} AS key"
        tagged_dfs += [
            source_df.selectExpr(*key_exprs, "true AS record"),
            repos.selectExpr(*key_exprs, "split"),
        ]
    counts_by_key = (
        union_by_name(tagged_dfs)
        .groupBy("source_name", "key")
        .agg(
            F.expr("count(record) AS records"),
            F.expr("count_if(split = 'train') AS train"),
            F.expr("count_if(split = 'test') AS test"),
        )
    )
    is_source_key = "key IS NOT NULL AND records > 0"
    is_matched = f"{is_source_key} AND train + test > 0"
    return counts_by_key.groupBy("source_name").agg(
        F.expr("sum(records) AS n_records"),
        F.expr(f"sum(if({is_matched}, 0, records)) AS n_unmatched_records"),
        F.expr(f"count_if({is_source_key}) AS n_keys"),
        F.expr(f"count_if({is_source_key} AND train + test = 0) AS n_unmatched_keys"),
        F.expr(f"sum(if({is_matched}, 0, train)) AS n_train_without"),
        F.expr(f"sum(if({is_matched}, 0, test)) AS n_test_without"),
    )
