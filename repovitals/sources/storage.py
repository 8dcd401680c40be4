"""Storage helpers for outputs and intermediate results.

Intermediate results are written to the shared folder configured in ``spark.checkpoint.dir``,
never only to an executor's memory or local disk, so they survive executor loss.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repovitals.sources import files
from repovitals.sources.bucketed import BucketSpec

DRAFTS, REPLACED = "_drafts", "_replaced"

# Entries that Spark writes to an output folder: marker files, part files and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"[_.]|part-|\w+=")
_SHARED_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. If unset, create one in the warehouse, deleted at exit."""
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            if warehouse.startswith("file:") and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors reach"
                )
            fallback_folder = f"{warehouse}/repovitals-{uuid.uuid4().hex}"
            sc.setCheckpointDir(fallback_folder)
            files.discard_at_exit(spark, fallback_folder)
            folder = sc.getCheckpointDir()
        elif sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/repovitals/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a :func:`new_scratch_path` for large intermediate results and delete it afterwards."""
    folder = new_scratch_path(spark, prefix)
    try:
        yield folder
    finally:
        files.delete_scratch_folder(spark, folder)


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application exits.

    Unlike a checkpoint, it supports column pruning and has accurate size statistics. A checkpoint
    inherits its plan's size estimate, which iterative self-joins would square at every step.
    """
    folder = new_scratch_path(rows.sparkSession, "scratch")
    stored_df = store(rows, folder, "rows", buckets=buckets)
    files.discard_at_exit(rows.sparkSession, folder)
    return stored_df


def materialize_with_counts(
    rows: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return a :func:`scratch_table` and the number of rows matching each named condition.

    Counting rereads only the columns in the conditions. An ``Observation`` would avoid that, but
    leaves the session unserializable, which breaks Spark ML models that hold a training summary.
    """
    stored_df = scratch_table(rows)
    count_exprs = (
        f"count_if({condition}) AS {name}" for name, condition in conditions.items()
    )
    return stored_df, stored_df.selectExpr(*count_exprs).first().asDict()


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a write path whose contents end up at ``folder/name`` if the block succeeds.

    An existing output stays readable while the new one is staged, and stays in place if the write
    fails. It is then archived under ``folder/_replaced``, which Spark's readers ignore. Raises an
    error if the destination contains anything that Spark did not write.

    The swap takes two renames; :func:`recover_output` completes an interrupted one. For a table
    with concurrent readers, use :mod:`~repovitals.sources.published` instead.
    """
    folder = folder.rstrip("/")
    path = recover_output(spark, f"{folder}/{name}")
    if not files.exists(spark, path):
        yield path
        return
    for entry in files.list_dir(spark, path):
        if not _SPARK_OUTPUT_PATTERN.match(entry):
            raise FileExistsError(
                f"will not replace {path}: {entry} is not an earlier output"
            )
    write_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{folder}/{DRAFTS}/{write_id}"
    yield staging_path
    files.write_json(spark, f"{folder}/{DRAFTS}/{name}.json", write_id)
    files.move(spark, path, f"{folder}/{REPLACED}/{write_id}/{name}")
    recover_output(spark, path)


def recover_output(spark: SparkSession, path: str) -> str:
    """Return ``path``, first moving a completed staged write there if the output is missing."""
    folder, _, name = path.rpartition("/")
    staging_folder = f"{folder or '.'}/{DRAFTS}"
    if not files.exists(spark, path) and (
        write_id := files.read_json(spark, f"{staging_folder}/{name}.json")
    ):
        if files.exists(spark, f"{staging_folder}/{write_id}"):
            files.move(spark, f"{staging_folder}/{write_id}", path)
    return path


def store(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Write Parquet to ``folder/name``, replacing any existing output, and read it back."""
    if partition_by and buckets:
        raise ValueError("a table is stored either in partitions or in buckets")
    spark = rows.sparkSession
    with replacing(spark, folder, name) as path:
        if buckets:
            buckets.write(rows, path)
        else:
            rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return read_parquet_with_schema(spark, f"{folder}/{name}", rows.schema, buckets)


def read_parquet_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Read Parquet in the schema's column order, including partition columns and dotted names."""
    if buckets:
        return buckets.read(spark, path, schema)
    df = spark.read.schema(schema).parquet(path)
    if df.columns == schema.names:
        return df
    return df.select(["`" + name.replace("`", "``") + "`" for name in schema.names])
