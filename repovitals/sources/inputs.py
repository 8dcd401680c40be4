"""Read and validate the raw exports in an input directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from repovitals.session import run_concurrently
from repovitals.sources.csv import is_csv, read_csv
from repovitals.sources.files import require_path
from repovitals.sources.schemas import EXPORT_SCHEMAS, LOADED_LOG_SCHEMAS, require_types

FORMATS = ("parquet", "csv")


class Inputs:
    """Reader for the exports in ``folder``, each a file or directory ``<table>.<file_format>``.

    ``paths`` overrides the location of individual tables, for example to use a sample of the
    commit log. A path like ``x.csv`` or ``x.csv.gz`` is read as CSV, and any other as Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        paths: Mapping[str, str] | None = None,
    ) -> None:
        if file_format not in FORMATS:
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.paths = {
            table: f"{folder}/{table}.{file_format}" for table in EXPORT_SCHEMAS
        }
        for table, path in (paths or {}).items():
            if table not in EXPORT_SCHEMAS:
                raise ValueError(
                    f"unknown table {table!r}; the tables are {list(EXPORT_SCHEMAS)}"
                )
            self.paths[table] = path

    def as_given(self, table: str) -> DataFrame:
        """Read a table with all of its columns, validating the required ones."""
        path = self.paths[table]
        require_path(self.spark, path)
        if is_csv(path):
            return read_csv(self.spark, path, EXPORT_SCHEMAS[table])
        df = self.spark.read.parquet(path)
        require_types(table, df, EXPORT_SCHEMAS[table])
        return df

    def all_as_given(self) -> dict[str, DataFrame]:
        """Read all seven tables with :meth:`as_given`, keyed by table name."""
        dfs = run_concurrently(
            self.spark, [partial(self.as_given, table) for table in EXPORT_SCHEMAS]
        )
        return dict(zip(EXPORT_SCHEMAS, dfs))

    def __getitem__(self, table: str) -> DataFrame:
        """Read only the required columns of a table."""
        return self.as_given(table).select(*EXPORT_SCHEMAS[table])

    def log(self, table: str) -> DataFrame:
        """Read the commit or issue log with the loader's schema if it matches, else the raw one."""
        path = self.paths[table]
        loaded_schema = LOADED_LOG_SCHEMAS[table]
        require_path(self.spark, path)
        if is_csv(path):
            return self[table]
        df = self.spark.read.parquet(path)
        columns = (
            loaded_schema
            if set(loaded_schema) <= set(df.columns)
            else EXPORT_SCHEMAS[table]
        )
        require_types(table, df, columns)
        return df.select(*columns)

    def read(self, *tables: str) -> list[DataFrame]:
        """Read several tables, listing and validating their files concurrently."""
        return run_concurrently(
            self.spark, [partial(self.__getitem__, table) for table in tables]
        )
