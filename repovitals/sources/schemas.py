"""Schemas of the seven raw exports. Timestamps and lists are exported as strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

ColumnTypes = Mapping[str, str]

EXPORT_SCHEMAS: dict[str, ColumnTypes] = {
    "train_repos": {
        "repo_id": "string",
        "owner": "string",
        "repo": "string",
        "active": "boolean",
    },
    "test_repos": {"repo_id": "string", "owner": "string", "repo": "string"},
    "repo_meta": {"repo_id": "string", "stars": "string", "files": "string"},
    "commits": {
        "commit_sha": "string",
        "author_date": "string",
        "author_name": "string",
        "author_timezonedelta": "bigint",
        "message": "string",
        "parent": "string",
        "repo_names": "string",
    },
    "issues": {
        "issue_id": "bigint",
        "repo_id": "string",
        "state": "string",
        "closed_at": "string",
        "body": "string",
    },
    "pulls": {"pull_id": "bigint", "repo_id": "string", "state": "string"},
    "submission_template": {"repo_id": "string", "pred": "double"},
}

# Schemas of the commit and issue logs as the loaders store them, with timestamps and lists parsed.
LOADED_LOG_SCHEMAS: dict[str, ColumnTypes] = {
    "commits": {
        "commit_sha": "string",
        "author_time": "timestamp",
        "author_name": "string",
        "author_timezonedelta": "bigint",
        "message": "string",
        "parent": "array<string>",
        "repo_names": "array<string>",
        "damaged": "boolean",
    },
    "issues": {
        "issue_id": "bigint",
        "repo_id": "string",
        "state": "string",
        "closed_time": "timestamp",
        "body": "string",
        "damaged": "boolean",
    },
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(columns: ColumnTypes) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )


def require_columns(
    table: str, columns: Iterable[str], required: Iterable[str]
) -> None:
    """Raise :class:`SchemaError` listing any required columns missing from ``columns``."""
    columns = list(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise SchemaError(
            f"{table} lacks the required columns {missing}; it has {columns}"
        )


def require_types(table: str, df: DataFrame, required: ColumnTypes) -> None:
    """Raise :class:`SchemaError` unless every required column exists with the expected type."""
    actual_types = dict(df.dtypes)
    require_columns(table, actual_types, required)
    mismatches = [
        f"{name} is {actual_types[name]} instead of {dtype}"
        for name, dtype in required.items()
        if actual_types[name] != dtype
    ]
    if mismatches:
        raise SchemaError(
            f"{table} has columns of the wrong type: {', '.join(mismatches)}"
        )
