"""Lossless CSV I/O that preserves line breaks, quotes, surrounding whitespace and null vs. empty.

Records end with LF or CRLF, quotes inside a field are doubled, an empty field is null and ``""``
is the empty string. Quotes are literal in a field that does not begin with a quote.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import partial
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from repovitals.functions.arrays import let
from repovitals.session import run_concurrently, estimate_size_bytes
from repovitals.sources import files
from repovitals.sources.record_index import (
    ReadCheckpoint,
    UnterminatedQuoteError,
    RecordIndex,
    is_indexable,
)
from repovitals.sources.schemas import ColumnTypes, to_ddl, require_columns
from repovitals.sources.single_file import join_parts
from repovitals.sources.storage import replacing, temporary_folder
from repovitals.sources.unpacked import read_decompressed_records

SINGLE_FILE_NAME = "part-all.csv"

_DIALECT_OPTIONS = {"header": True, "escape": '"'}
# Spark reads "" as null unless nullValue is a sentinel that never occurs in the data.
_NULL_MARKER = uuid.uuid4().hex
_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": True,
    "nullValue": _NULL_MARKER,
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark treats this character as a line break when parsing a single record.
_PARSER_EOF_CHAR = "\uffff"
_CORRUPT_RECORD_COL = "_unfit_record"
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}

log = logging.getLogger(__name__)


class _CsvLayout(NamedTuple):
    """A CSV table's schema and raw header line, excluding the trailing LF."""

    schema: str | None
    header: str

    @property
    def options(self) -> dict[str, str | None]:
        """Reader options. Without an explicit ``lineSep``, Spark normalizes CRLF to LF."""
        return {
            "schema": self.schema,
            "lineSep": "\r\n" if self.header.endswith("\r") else "\n",
        }


def is_csv(path: str) -> bool:
    """Return whether the path has a CSV extension, such as ``x.csv`` or ``x.csv.gz``."""
    return ".csv" in PurePosixPath(path).suffixes


def read_csv(spark: SparkSession, path: str, columns: ColumnTypes) -> DataFrame:
    """Read a CSV file or directory, applying the declared column types.

    Columns are matched by header name, in any order. Undeclared columns are read as strings, and
    an unnamed index column is dropped. All files in a directory must share the same header and
    line ending. A mismatched file, or a value that cannot be parsed as its type, fails the job.

    Fields may span lines, so Spark's built-in reader uses one task per file. Files larger than a
    partition are instead read in parallel splits, as in :func:`read_records`.
    """
    layout = _infer_layout(spark, path, columns)
    part_bytes = _get_max_partition_bytes(spark)
    df = spark.read.csv(path, **layout.options, **_READ_OPTIONS)
    if estimate_size_bytes(df) > part_bytes and (
        large_files := _list_files_larger_than(spark, path, part_bytes)
    ):
        try:
            records = _parse_records(
                _read_raw_records(spark, large_files, layout, part_bytes), layout
            )
        except UnterminatedQuoteError as exc:
            log.warning("each file has to be read by one task, because %s", exc)
        else:
            small_files_df = df.filter(
                df.metadataColumn("_metadata")["file_size"] <= part_bytes
            )
            return records.select("cells.*").union(small_files_df.drop(_NULL_MARKER))
    return df.drop(_NULL_MARKER)


def read_records(
    spark: SparkSession,
    path: str,
    columns: ColumnTypes,
    part_bytes: int | None = None,
    tolerant: bool = False,
) -> DataFrame:
    """Read one file in parallel splits of ``part_bytes`` (default: Spark's max partition size).

    Each row has ``record_no``, ``start_byte``, ``part_no``, the raw text in ``record``, and a
    ``cells`` struct with the values that :func:`read_csv` would return. A malformed record (wrong
    field count, type mismatch, or unterminated quote at end of file) fails the job, unless
    ``tolerant`` is set, in which case its ``cells`` is null.

    An uncompressed file that PyArrow can open is read in place without a shuffle. Any other file,
    such as ``x.csv.gz`` or ``x.csv.bz2``, is read through :mod:`~repovitals.sources.unpacked`.
    """
    part_bytes = _get_max_partition_bytes(spark) if part_bytes is None else part_bytes
    if part_bytes < 1:
        raise ValueError(f"part_bytes must be at least 1, not {part_bytes}")
    if not (files.get_file_status(spark, path).is_file and is_csv(path)):
        raise ValueError(
            f"{path} must be a file named *.csv, or like *.csv.gz if it is compressed"
        )
    layout = _infer_layout(spark, path, columns)
    return _parse_records(
        _read_raw_records(spark, [path], layout, part_bytes, tolerant), layout, tolerant
    )


def read_new_records(
    spark: SparkSession,
    path: str,
    columns: ColumnTypes,
    checkpoint: ReadCheckpoint = ReadCheckpoint(),
    part_bytes: int | None = None,
    tolerant: bool = False,
) -> tuple[DataFrame, ReadCheckpoint]:
    """Like :func:`read_records`, but read only the complete records after ``checkpoint``.

    The file must be uncompressed. Also returns the checkpoint for the next call. ``part_no``
    restarts at 0 on each call.
    """
    part_bytes = _get_max_partition_bytes(spark) if part_bytes is None else part_bytes
    index, next_checkpoint = RecordIndex.since(spark, path, part_bytes, checkpoint)
    layout = _infer_layout(spark, path, columns)
    return (
        _parse_records(index.records(spark, layout.header), layout, tolerant),
        next_checkpoint,
    )


def stream_csv(
    spark: SparkSession, folder: str, columns: ColumnTypes, **options: object
) -> DataFrame:
    """Stream the given columns from CSV files as they arrive in a directory.

    Columns are matched by name as in :func:`read_csv`, using the header of the files present at
    startup. If there are none, files must have exactly these columns, in order, and LF endings.
    """
    has_files = any(
        not name.startswith(("_", ".")) for name in files.list_dir(spark, folder)
    )
    layout = (
        _infer_layout(spark, folder, columns)
        if has_files
        else _CsvLayout(to_ddl(columns), "")
    )
    stream_df = spark.readStream.options(**options).csv(
        folder, **layout.options, **_READ_OPTIONS
    )
    return stream_df.select(*columns)


def write_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write one CSV file per partition to ``folder/name``, overwriting any existing output."""
    with replacing(rows.sparkSession, folder, name) as path:
        rows.write.csv(path, **_WRITE_OPTIONS)
    return f"{folder}/{name}"


def write_csv_file(
    rows: DataFrame, folder: str, name: str, sort_cols: Sequence[str]
) -> str:
    """Like :func:`write_csv`, but write a single file sorted by ``sort_cols``, which are dropped.

    Each task sorts and writes one range partition, and the part files are then concatenated.
    """
    spark = rows.sparkSession
    sorted_df = rows.orderBy(*sort_cols).drop(*sort_cols)
    with temporary_folder(spark, "csv-parts") as parts_dir, replacing(
        spark, folder, name
    ) as path:
        write_header = partial(
            sorted_df.limit(0).write.csv, f"{parts_dir}/header", **_WRITE_OPTIONS
        )
        write_records = partial(
            sorted_df.write.csv,
            f"{parts_dir}/records",
            **{**_WRITE_OPTIONS, "header": False},
        )
        run_concurrently(spark, [write_header, write_records])
        join_parts(
            spark,
            [f"{parts_dir}/header", f"{parts_dir}/records"],
            f"{path}/_{SINGLE_FILE_NAME}",
        )
        files.move(spark, f"{path}/_{SINGLE_FILE_NAME}", f"{path}/{SINGLE_FILE_NAME}")
    return f"{folder}/{name}/{SINGLE_FILE_NAME}"


def _get_max_partition_bytes(spark: SparkSession) -> int:
    return spark._jconf.filesMaxPartitionBytes()


def _list_files_larger_than(spark: SparkSession, path: str, size: int) -> list[str]:
    """List files larger than ``size`` bytes. Safe to collect: there are fewer than read tasks."""
    listing_df = (
        spark.read.format("binaryFile").load(path).filter(F.col("length") > size)
    )
    return sorted(row.path for row in listing_df.select("path").collect())


def _read_raw_records(
    spark: SparkSession,
    paths: list[str],
    layout: _CsvLayout,
    part_bytes: int,
    tolerant: bool = False,
) -> DataFrame:
    if not all(is_indexable(spark, path) for path in paths):
        return read_decompressed_records(
            spark, paths, layout.header, part_bytes, tolerant
        )
    return RecordIndex.build(spark, paths, part_bytes, tolerant).records(
        spark, layout.header
    )


def _parse_records(
    records: DataFrame, layout: _CsvLayout, tolerant: bool = False
) -> DataFrame:
    schema = StructType.fromDDL(layout.schema)
    if tolerant:
        parsed = _parse_record(
            F.col("record"),
            schema.add(_CORRUPT_RECORD_COL, StringType()),
            **_PERMISSIVE_OPTIONS,
        )
        cells = let(
            parsed,
            lambda row: F.when(
                row[_CORRUPT_RECORD_COL].isNull(), row.dropFields(_CORRUPT_RECORD_COL)
            ),
        )
        cells = F.when(~F.col("cut_off"), cells)
    else:
        cells = _parse_record(F.col("record"), schema)
    if _NULL_MARKER in schema.names:
        cells = let(cells, lambda row: row.dropFields(f"`{_NULL_MARKER}`"))
    return records.withColumn("cells", cells).drop("cut_off")


def _parse_record(record: Column, schema: StructType, **extra_options: str) -> Column:
    options = {
        name: str(value) for name, value in _READ_OPTIONS.items()
    } | extra_options

    def parse(text: Column) -> Column:
        return F.from_csv(text, schema.toDDL(), options)

    def unescape(cells: Column) -> Column:
        def unescape_field(name: str) -> Column:
            is_string = schema[name].dataType == StringType()
            return (
                F.replace(cells[name], placeholder, F.lit(_PARSER_EOF_CHAR))
                if is_string
                else cells[name]
            )

        return F.struct(*(unescape_field(name).alias(name) for name in schema.names))

    placeholder = F.lit(f"<{_NULL_MARKER}>")
    escaped = F.replace(record, F.lit(_PARSER_EOF_CHAR), placeholder)
    return F.when(
        record.contains(_PARSER_EOF_CHAR), let(parse(escaped), unescape)
    ).otherwise(parse(record))


def _infer_layout(spark: SparkSession, path: str, columns: ColumnTypes) -> _CsvLayout:
    first_line = (
        spark.read.text(path, lineSep="\n")
        .filter(~F.col("value").isin("", "\r"))
        .first()
    )
    layout = _CsvLayout(None, first_line.value if first_line else "")
    header = spark.read.csv(path, **layout.options, **_READ_OPTIONS).columns
    require_columns(path, header, columns)
    # When Spark validates each file's header, an unnamed column appears as the null marker.
    names = [
        _NULL_MARKER if name == f"_c{i}" else name for i, name in enumerate(header)
    ]
    return layout._replace(
        schema=to_ddl({name: columns.get(name, "string") for name in names})
    )
