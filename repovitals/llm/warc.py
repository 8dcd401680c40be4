"""Write web pages to WARC files and look them up by URL through a capture index.

An archive is a folder containing ``warc/*.warc.gz`` (one gzip member per record), the
:mod:`~repovitals.llm.capture_index` under ``index``, and ``manifest.json``. The manifest is written
last and only references output from task attempts that Spark accepted, so orphaned files from lost
executors are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repovitals.llm import capture_index
from repovitals.llm.arrays import map_partition_rows
from repovitals.llm.capture_index import BLOCK_LINES, Extent
from repovitals.llm.columns import sanitized_text
from repovitals.llm.stores import (
    GzipMemberReader,
    get_task_attempt_name,
    writing_members,
)
from repovitals.llm.warc_records import (
    Capture,
    build_page_record,
    parse_record,
    payload_digest,
    build_warcinfo_record,
)
from repovitals.operators.skew import skew_join
from repovitals.session import get_shuffle_partitions
from repovitals.sources import files
from repovitals.sources.storage import scratch_table

MIN_REVISIT_BYTES = 1000
TARGET_FILE_BYTES = 1 << 30

_MANIFEST_FILE = "manifest.json"
_LOCATION_SCHEMA = "filename string, offset long, length long"
_WRITTEN_RECORD_SCHEMA = f"page_id long, url string, date string, shared string, revisit boolean, {_LOCATION_SCHEMA}"
_INDEX_ENTRY_SCHEMA = (
    f"url string, {_LOCATION_SCHEMA}, original struct<{_LOCATION_SCHEMA}>"
)
# Records that start in the same chunk of a file are read by the same task.
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class WarcArchive:
    """A committed WARC archive at the URI ``folder``.

    All read methods return one row per capture, with ``page_id``, ``url``, the ``captured_at``
    timestamp, ``record_type``, ``refers_to`` (for a revisit, the page id of the original response)
    and the full ``payload``, verified against its digest.
    """

    spark: SparkSession
    folder: str
    shards: list[Extent]

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: Column | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = TARGET_FILE_BYTES,
        block_lines: int = BLOCK_LINES,
    ) -> WarcArchive:
        """Write one record per row of ``pages (page_id, url, html)`` and build the capture index.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
        stored as a response and the others as revisits of it. ``captured_at`` is a timestamp column
        that defaults to the current time if omitted or null. Raises ``FileExistsError`` if
        ``folder`` already contains a committed archive.

        Null HTML is stored as an empty payload. A null URL is written as ``about:blank`` and read
        back as null. Duplicate rows each get a record of the same type. A page with a null id is
        never the target of a revisit. Empty input produces a valid, empty archive.
        """
        spark = pages.sparkSession
        uri = files.get_uri(spark, folder)
        if files.exists(spark, f"{folder}/{_MANIFEST_FILE}"):
            raise FileExistsError(f"{folder} already holds an archive")
        captures = _with_originals(
            _prepare_captures(pages, captured_at), min_revisit_bytes
        )
        write_partition = partial(_write_records, folder=uri, file_bytes=file_bytes)
        lines = _build_index_lines(
            scratch_table(
                map_partition_rows(captures, write_partition, _WRITTEN_RECORD_SCHEMA)
            )
        )
        shards = capture_index.write_index(lines, uri, block_lines)
        files.write_json(spark, f"{folder}/{_MANIFEST_FILE}", {"shards": shards})
        return cls(spark, uri, shards)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> WarcArchive:
        """Open an archive created by :meth:`write`, even if the folder has since been moved."""
        manifest = files.read_json(spark, f"{folder}/{_MANIFEST_FILE}")
        if manifest is None:
            raise FileNotFoundError(f"there is no finished archive in {folder}")
        shards = [Extent(*shard) for shard in manifest["shards"]]
        return cls(spark, files.get_uri(spark, folder), shards)

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Return each capture whose URL key matches that of any ``url``, exactly once."""
        return self._read(
            self._lines(urls.select(capture_index.url_range(sanitized_text("url"))))
        )

    def lookup_domains(self, domains: DataFrame) -> DataFrame:
        """Return each capture from any given ``domain`` or its subdomains, exactly once."""
        ranges = domains.select(capture_index.domain_ranges(sanitized_text("domain")))
        return self._read(self._lines(ranges).distinct())

    def scan(self) -> DataFrame:
        """Return all captures in the archive."""
        upper_bound = self.shards[-1].last + " " if self.shards else ""
        full_range = self.spark.range(1).select(
            F.lit("").alias("low"), F.lit(upper_bound).alias("high")
        )
        return self._read(self._lines(full_range))

    def _lines(self, ranges: DataFrame) -> DataFrame:
        return capture_index.find_lines(ranges, self.folder, self.shards)

    def _read(self, lines: DataFrame) -> DataFrame:
        entry = F.from_json(F.split("line", " ", 3)[2], _INDEX_ENTRY_SCHEMA)
        chunk_id = F.floor(F.col("offset") / _CHUNK_BYTES)
        sorted_entries = (
            lines.select(F.inline_outer(F.array(entry)))
            .repartition(get_shuffle_partitions(self.spark), "filename", chunk_id)
            .sortWithinPartitions("filename", "offset")
        )
        schema = """page_id long, url string, captured_at string, record_type string,
            refers_to long, payload binary"""
        records = map_partition_rows(
            sorted_entries, partial(_read_records, folder=self.folder), schema
        )
        return records.withColumn("captured_at", F.col("captured_at").cast("timestamp"))


def _prepare_captures(pages: DataFrame, captured_at: Column | None) -> DataFrame:
    now = F.lit(datetime.now(timezone.utc))
    timestamp = (
        now if captured_at is None else F.coalesce(captured_at.cast("timestamp"), now)
    )
    utc_timestamp = F.timestamp_add(
        "second", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.concat(F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        sanitized_text("html").cast("binary").alias("payload"),
    )


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add the digest of duplicate payloads (``shared``) and each revisit's ``original`` capture."""
    hashed = captures.withColumn("digest", F.sha2("payload", 256))
    dedup_candidates = hashed.filter(F.length("payload") >= min_bytes)
    original = F.max(F.struct("page_id", "url", "date")).alias("original")
    originals = dedup_candidates.groupBy("digest").agg(
        original, F.count("*").alias("copies")
    )
    originals = scratch_table(
        originals.filter("copies > 1 AND original.page_id IS NOT NULL")
    )
    return skew_join(hashed, originals, "digest").selectExpr(
        "payload",
        "page_id",
        "url",
        "date",
        "if(copies > 1, digest, NULL) AS shared",
        "if(page_id <=> original.page_id, NULL, original) AS original",
    )


def _write_records(
    rows: Iterator[tuple], folder: str, file_bytes: int
) -> Iterator[tuple]:
    for first_row in rows:
        file_name = f"{get_task_attempt_name()}.warc.gz"
        with writing_members(folder, f"warc/{file_name}") as writer:
            for payload, page_id, url, date, shared_digest, original in chain(
                [first_row], rows
            ):
                if not writer.size:
                    writer.append(build_warcinfo_record(file_name, date))
                capture = Capture(page_id, url, date)
                location = writer.append(
                    build_page_record(
                        capture, payload, original and Capture(**original)
                    )
                )
                yield *capture, shared_digest, original is not None, f"warc/{file_name}", *location
                if writer.size >= file_bytes:
                    break


def _build_index_lines(records: DataFrame) -> DataFrame:
    """Build one index line per record. Revisit lines include the original response's location."""
    responses = records.filter("shared IS NOT NULL AND NOT revisit").groupBy("shared")
    locations = responses.agg(
        F.min(F.struct("filename", "offset", "length")).alias("original")
    )
    revisits = skew_join(records.filter("revisit"), locations, "shared", "inner")
    entries = revisits.unionByName(
        records.filter("NOT revisit"), allowMissingColumns=True
    )
    entry_json = F.to_json(
        F.struct("url", "page_id", "filename", "offset", "length", "original")
    )
    key = capture_index.url_key(F.col("url"))
    timestamp = F.translate("date", "-T:Z", "")
    return entries.select(F.concat_ws(" ", key, timestamp, entry_json).alias("line"))


def _read_records(entries: Iterable[tuple], folder: str) -> Iterator[tuple]:
    reader = GzipMemberReader(folder)
    original_reader = GzipMemberReader(folder)
    read_original = lru_cache(16)(
        lambda *location: parse_record(original_reader.read(*location))
    )
    for url, *location, original in entries:
        record = parse_record(reader.read(*location))
        response = read_original(*original.values()) if original else record
        if payload_digest(response.payload) != record.headers["WARC-Payload-Digest"]:
            raise ValueError(
                f"the payload of the record at {location} does not match its digest"
            )
        date = record.headers["WARC-Date"]
        record_type = record.headers["WARC-Type"]
        yield record.page_id, url, date, record_type, original and response.page_id, response.payload
