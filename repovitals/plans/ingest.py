"""Ingestion jobs that convert raw exports to typed Parquet tables and quarantine corrupt records.

Each job writes its table to a subdirectory of ``output`` named after the table and returns the
stored result. Corrupt records are copied unchanged to the same name under ``output/quarantine``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repovitals.features.metadata import FILE_LIST, STAR_LIST, file_entries, star_events
from repovitals.features.names import KEY_COLUMNS
from repovitals.features.repos import union_splits
from repovitals.functions.hashing import in_sample
from repovitals.functions.lists import STRING_LIST
from repovitals.functions.times import Recency, iso_time, plain_time
from repovitals.operators.columns import union_by_name
from repovitals.session import run_concurrently
from repovitals.sources import files
from repovitals.sources.csv import read_new_records, read_records
from repovitals.sources.inputs import Inputs
from repovitals.sources.record_index import ReadCheckpoint
from repovitals.sources.schemas import EXPORT_SCHEMAS
from repovitals.sources.storage import store

SAMPLE_PERCENTS = (10, 1)
COMMIT_LOG, ISSUE_LOG = "commit_log", "issue_log"
LOG_SCHEMAS = {"commits": COMMIT_LOG, "issues": ISSUE_LOG}
# Columns that locate a record within a single CSV file.
POSITION_COLUMNS = ("record_no", "start_byte", "part_no")
MALFORMED = "malformed"
# Partition column and checkpoint file name for incrementally loaded logs.
INCREMENT = "from_byte"
_BOOKMARK = "_bookmark.json"


def load_repo_lists(inputs: Inputs, output: str) -> DataFrame:
    """Union the train and test lists into the ``repos`` table, with a split column."""
    return store(
        union_splits(*inputs.read("train_repos", "test_repos")), output, "repos"
    )


def attach_repo_metadata(inputs: Inputs, output: str) -> DataFrame:
    """Write every listed repository with its raw star and file lists, which are null if missing."""
    repos = union_splits(*inputs.read("train_repos", "test_repos"))
    joined = repos.join(inputs["repo_meta"], "repo_id", "left")
    columns = (*KEY_COLUMNS, "owner", "repo", "active", "stars", "files")
    return store(joined.select(*columns), output, "repos_with_lists")


def load_commit_log(inputs: Inputs, output: str) -> DataFrame:
    """Write ``commit_log``: all commits with parsed timestamps and lists, and a ``damaged`` flag."""
    return _load_log(inputs["commits"], "commits", output)


def load_issue_log(inputs: Inputs, output: str) -> DataFrame:
    """Write ``issue_log``: all issues with parsed close timestamps and a ``damaged`` flag."""
    return _load_log(inputs["issues"], "issues", output)


def load_log_file(
    spark: SparkSession,
    table: str,
    path: str,
    output: str,
    part_bytes: int | None = None,
    tolerant: bool = False,
) -> DataFrame:
    """Load ``commits`` or ``issues`` from a single CSV file, reading its splits in parallel.

    The output matches :func:`load_commit_log` or :func:`load_issue_log`, plus
    :data:`POSITION_COLUMNS`. The quarantine table also has those columns and the full raw
    ``record``, so corrupt rows can be traced back to the source file.

    If ``tolerant``, a record that is truncated or does not match the header does not fail the load.
    It becomes a ``damaged`` row with only its position, flagged ``malformed`` in the quarantine.
    """
    _validate_log_table(table)
    records = read_records(spark, path, EXPORT_SCHEMAS[table], part_bytes, tolerant)
    return _load_records(records, table, output, tolerant)


def load_appended(
    spark: SparkSession,
    table: str,
    path: str,
    output: str,
    part_bytes: int | None = None,
    tolerant: bool = False,
) -> DataFrame:
    """Incremental version of :func:`load_log_file` for an uncompressed, append-only file.

    New records are written to a new partition of the log and of its quarantine table before the
    checkpoint advances. Retrying an interrupted run overwrites that partition, so each record is
    stored exactly once. A final record without a trailing newline is deferred to the next run.

    The path may change between runs, but the file must start with the data already loaded;
    otherwise the load fails without changing anything. Concurrent runs are not supported.
    Returns the full log.
    """
    _validate_log_table(table)
    log_dir = f"{output}/{LOG_SCHEMAS[table]}"
    if any(name.startswith("part-") for name in files.list_dir(spark, log_dir)):
        raise FileExistsError(
            f"{log_dir} was loaded as a whole, so nothing can be appended to it"
        )
    saved_state = files.read_json(spark, f"{log_dir}/{_BOOKMARK}")
    checkpoint = ReadCheckpoint(**saved_state or {})
    records, new_checkpoint = read_new_records(
        spark, path, EXPORT_SCHEMAS[table], checkpoint, part_bytes, tolerant
    )
    if new_checkpoint != checkpoint or not saved_state:
        _load_records(
            records, table, output, tolerant, f"{INCREMENT}={checkpoint.byte}"
        )
        files.write_json(spark, f"{log_dir}/{_BOOKMARK}", new_checkpoint._asdict())
    return spark.read.parquet(log_dir).drop("raw", INCREMENT)


def trace_log_file(
    spark: SparkSession, table: str, path: str, part_bytes: int | None = None
) -> DataFrame:
    """Return the position, raw ``cells`` and ``damaged`` flag of each record in a CSV log file."""
    _validate_log_table(table)
    records = read_records(
        spark, path, dict.fromkeys(EXPORT_SCHEMAS[table], "string"), part_bytes
    )
    cells = [F.col("cells")[name].alias(name) for name in EXPORT_SCHEMAS[table]]
    log_df = records.select(*POSITION_COLUMNS, *cells, F.array(*cells).alias("cells"))
    return _decode_log(log_df, table).select(*POSITION_COLUMNS, "cells", "damaged")


def get_loaded_log_paths(output: str) -> dict[str, str]:
    """Return the ``paths`` mapping that points :class:`Inputs` at the two logs in ``output``."""
    return {table: f"{output}/{name}" for table, name in LOG_SCHEMAS.items()}


def decode_file_lists(inputs: Inputs, output: str) -> DataFrame:
    """Write the ``files`` table, with one row per file of each repository."""
    meta = inputs["repo_meta"]
    corrupt_df = meta.select("repo_id", "files").filter(
        FILE_LIST.is_unreadable("files")
    )
    return _store_entries(file_entries(meta), corrupt_df, output, "files")


def decode_star_lists(
    inputs: Inputs, output: str, recency: Recency = Recency()
) -> DataFrame:
    """Write the ``stars`` table, with one row per star of each repository."""
    meta = inputs["repo_meta"]
    corrupt_df = meta.select("repo_id", "stars").filter(
        STAR_LIST.is_unreadable("stars")
    )
    return _store_entries(star_events(meta, recency), corrupt_df, output, "stars")


def sample_commits(
    inputs: Inputs,
    output: str,
    percents: Sequence[int] = SAMPLE_PERCENTS,
    seed: int = 0,
) -> DataFrame:
    """Write deterministic samples of the commit log as ``commit_sample_<percent>``.

    Samples keep the log's schema, so any job can read one in place of the log. Each is drawn from
    the next larger sample, so the log is scanned only once. Returns the union of all samples,
    tagged with ``sample_percent``.
    """
    sample_df, tagged_samples = inputs["commits"], []
    for percent in sorted(set(percents), reverse=True):
        filtered_df = sample_df.filter(in_sample("commit_sha", percent / 100, seed))
        sample_df = store(filtered_df, output, f"commit_sample_{percent}")
        tagged_samples.append(sample_df.selectExpr(f"{percent} AS sample_percent", "*"))
    return union_by_name(tagged_samples)


def _validate_log_table(table: str) -> None:
    if table not in LOG_SCHEMAS:
        raise ValueError(f"table must be one of {list(LOG_SCHEMAS)}, not {table!r}")


def _get_decoders(table: str) -> dict[str, tuple[str, Column]]:
    """Map each log column that needs decoding to its output name and decoding expression."""
    if table == "issues":
        return {"closed_at": ("closed_time", iso_time(F.col("closed_at")))}
    return {
        "author_date": ("author_time", plain_time(F.col("author_date"))),
        "parent": ("parent", STRING_LIST.decode("parent")),
        "repo_names": ("repo_names", STRING_LIST.decode("repo_names")),
    }


def _decode_log(
    log_df: DataFrame, table: str, audit_columns: Sequence[str] = ()
) -> DataFrame:
    """Decode a log and add ``damaged``, moving the original text and ``audit_columns`` to ``raw``."""
    decoders = _get_decoders(table)
    data_columns = log_df.drop(*audit_columns).columns
    decoded_df = log_df.select(
        *(
            decoders[c][1].alias(decoders[c][0]) if c in decoders else c
            for c in data_columns
        ),
        F.struct(*decoders, *audit_columns).alias("raw"),
    )
    failure_conditions = [
        f"raw.{source} IS NOT NULL AND {target} IS NULL"
        for source, (target, _) in decoders.items()
    ]
    if MALFORMED in audit_columns:
        failure_conditions.append(f"raw.{MALFORMED}")
    return decoded_df.withColumn("damaged", F.expr(" OR ".join(failure_conditions)))


def _load_records(
    records: DataFrame,
    table: str,
    output: str,
    tolerant: bool,
    partition: str | None = None,
) -> DataFrame:
    cells = (F.col("cells")[name].alias(name) for name in EXPORT_SCHEMAS[table])
    audit_columns = ["record", MALFORMED] if tolerant else ["record"]
    log_df = records.withColumn(MALFORMED, F.isnull("cells")).select(
        *cells, *POSITION_COLUMNS, *audit_columns
    )
    return _load_log(log_df, table, output, audit_columns, partition)


def _load_log(
    log_df: DataFrame,
    table: str,
    output: str,
    audit_columns: Sequence[str] = (),
    partition: str | None = None,
) -> DataFrame:
    """Write a log with its text columns decoded, and possibly renamed, in one pass over the export.

    Corrupt rows keep their original text in the stored ``raw`` column. The quarantine table is
    populated from that column to avoid parsing the export a second time.
    """

    def write_table(base_dir: str, df: DataFrame) -> DataFrame:
        destination = (
            (f"{base_dir}/{LOG_SCHEMAS[table]}", partition)
            if partition
            else (base_dir, LOG_SCHEMAS[table])
        )
        return store(df, *destination)

    flagged_df = _decode_log(log_df, table, audit_columns).withColumn(
        "raw", F.expr("if(damaged, raw, NULL)")
    )
    stored_df = write_table(output, flagged_df)
    raw_fields = flagged_df.schema["raw"].dataType.names
    original_columns = (f"raw.{c}" if c in raw_fields else c for c in log_df.columns)
    write_table(
        f"{output}/quarantine", stored_df.filter("damaged").select(*original_columns)
    )
    return stored_df.drop("raw")


def _store_entries(
    entries_df: DataFrame, corrupt_df: DataFrame, output: str, name: str
) -> DataFrame:
    write_tasks = [
        partial(store, entries_df, output, name),
        partial(store, corrupt_df, f"{output}/quarantine", name),
    ]
    return run_concurrently(entries_df.sparkSession, write_tasks)[0]
