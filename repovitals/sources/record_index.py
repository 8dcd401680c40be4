"""Index the record boundaries of large CSV files so that each can be read in parallel.

A line break ends a record only outside quotes, and a reader starting mid-file cannot know the quote
state: quoted text may look just like records. But quotes inside a field are escaped by doubling,
so only odd-length runs of quotes matter. After a comma or line break, such a run opens or closes a
field. Elsewhere it closes a field or is literal text, as in ``5" disk``; either way, what follows
is outside quotes.

1. Each task scans a byte range for record starts and the final quote state, once for each possible
   initial state (outside or inside quotes).
2. Chaining the scan results resolves the actual initial state of each range, giving the index.
3. Each task reads the records that start in its range in full, even if they extend beyond it.

Fields are not parsed here; :mod:`~repovitals.sources.csv` leaves that to Spark.
"""

from __future__ import annotations

import codecs
import hashlib
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from repovitals.sources import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File systems that support byte-range reads from tasks, as Hadoop scheme -> PyArrow scheme.
SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfss": "abfss",
}
CHUNK_BYTES = 8 << 20
# Candidate initial states (outside, inside quotes), both tracked until the actual one is known.
QUOTE_STATES = (False, True)

_QUOTE, _COMMA, _LF, _CR = b'",\n\r'
_LOOKAHEAD_BYTES = 4096
_DIGEST_BYTES = 64 << 10
_SCAN_RESULT_TYPE = pa.struct(
    {**dict.fromkeys(("first", "last", "count"), pa.int64()), "inside": pa.bool_()}
)
_RANGE_SCAN_SCHEMA = "range long, cases array<struct<first: long, last: long, count: long, inside: boolean>>"
_RECORD_SCHEMA = (
    "record_no long, start_byte long, part_no int, record string, cut_off boolean"
)


class UnterminatedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field, which usually means it was truncated."""

    @classmethod
    def unclosed(cls, uri: str) -> UnterminatedQuoteError:
        """Create the error for the file at ``uri``."""
        return cls(f"{uri} ends inside a quoted field")


class FileSplit(NamedTuple):
    """A byte range ``[start, stop)`` aligned to record boundaries. The file header is record 0.

    ``cut_off`` is true if the file ends inside a quoted field of the split's last record.
    """

    uri: str
    number: int
    start: int
    stop: int
    first_record: int
    cut_off: bool


class ReadCheckpoint(NamedTuple):
    """Read progress: a ``byte`` offset on a record boundary and the count of ``records`` before it.

    ``digest`` hashes the first and last 64 KB before that offset. It distinguishes an appended
    file from a rewritten one, but does not detect changes that leave both ends intact.
    """

    byte: int = 0
    records: int = 0
    digest: str = hashlib.sha256().hexdigest()


@dataclass(frozen=True)
class RecordIndex:
    """The splits of a set of uncompressed UTF-8 files, one per read task."""

    parts: tuple[FileSplit, ...]

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        part_bytes: int,
        tolerant: bool = False,
    ) -> RecordIndex:
        """Index files so that the records in a split start less than ``part_bytes`` apart.

        The index is cached while file sizes and modification times are unchanged. A file that
        ends inside a quoted field raises an error unless ``tolerant`` is set.
        """
        _require_indexable(spark, paths, part_bytes)
        file_statuses = tuple(
            (files.get_uri(spark, path), files.get_file_status(spark, path))
            for path in paths
        )
        index = _build_index(spark, file_statuses, part_bytes)
        for part in index.parts:
            if part.cut_off and not tolerant:
                raise UnterminatedQuoteError.unclosed(part.uri)
        return index

    @classmethod
    def since(
        cls, spark: SparkSession, path: str, part_bytes: int, checkpoint: ReadCheckpoint
    ) -> tuple[RecordIndex, ReadCheckpoint]:
        """Index the complete records after ``checkpoint``; return the index and next checkpoint.

        Earlier records are not rescanned. The file may still be growing, so a trailing record
        without a line break is left for the next call.
        """
        _require_indexable(spark, [path], part_bytes)
        uri = files.get_uri(spark, path)
        size = files.get_file_status(spark, path).size
        with _opened(uri) as file:
            if (
                size < checkpoint.byte
                or _digest(file, checkpoint.byte) != checkpoint.digest
            ):
                raise ValueError(
                    f"{path} does not begin with the {checkpoint.byte} bytes that were read"
                )
            scans = _surveys(
                spark, _split_byte_ranges(uri, checkpoint.byte, size, part_bytes)
            )
            parts, last_start, record_count = _build_splits(
                uri, size, scans, checkpoint.records
            )
            if not parts:
                return cls(()), checkpoint
            if parts[-1].cut_off or file.read_at(1, size - 1) != b"\n":
                size, record_count = last_start, record_count - 1
                parts[-1] = parts[-1]._replace(stop=size, cut_off=False)
            index = cls(tuple(part for part in parts if part.start < part.stop))
            return index, ReadCheckpoint(size, record_count, _digest(file, size))

    def records(self, spark: SparkSession, header: str) -> DataFrame:
        """Read each ``record`` as text, without its line break, along with its file position.

        ``record_no`` is 1-based; ``start_byte`` and ``part_no`` are 0-based. Empty lines are
        skipped. The job fails if a file's first line, up to its LF, does not match ``header``.
        A record with an unterminated quote is flagged as ``cut_off``.
        """
        read_split = partial(_read, self.parts, header.encode(), CHUNK_BYTES)
        records_df = _run_tasks(spark, len(self.parts), read_split, _RECORD_SCHEMA)
        return records_df.withColumn("record", F.make_valid_utf8("record"))


def is_indexable(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a single uncompressed file, of any name, that tasks can open."""
    uri = files.get_uri(spark, path)
    is_file = files.get_file_status(spark, path).is_file
    if (
        not is_file
        or files.is_compressed_file(spark, path)
        or uri.partition(":")[0] not in SCHEMES
    ):
        return False
    try:
        _opened(uri).close()
    except (OSError, pa.ArrowException):
        # PyArrow does not use the credentials and endpoints in the Hadoop configuration.
        return False
    return True


def _require_indexable(
    spark: SparkSession, paths: Sequence[str], part_bytes: int
) -> None:
    if part_bytes < 1:
        raise ValueError(f"part_bytes must be at least 1, not {part_bytes}")
    for path in paths:
        if not is_indexable(spark, path):
            raise ValueError(
                f"{path} must be an uncompressed file in one of {sorted(SCHEMES)}"
            )


def _digest(file: pa.NativeFile, stop: int) -> str:
    size = min(stop, _DIGEST_BYTES)
    return hashlib.sha256(
        file.read_at(size, 0) + file.read_at(size, stop - size)
    ).hexdigest()


class _ByteRange(NamedTuple):
    """The byte range of a file scanned by one task."""

    uri: str
    start: int
    stop: int
    is_first: bool


@lru_cache(maxsize=16)
def _build_index(
    spark: SparkSession,
    file_statuses: tuple[tuple[str, files.FileStatus], ...],
    part_bytes: int,
) -> RecordIndex:
    sizes = {uri: status.size for uri, status in file_statuses}
    ranges = [
        byte_range
        for uri, size in sizes.items()
        for byte_range in _split_byte_ranges(uri, 0, size, part_bytes)
    ]
    scans_by_file = groupby(
        _surveys(spark, ranges), lambda scan: ranges[scan.range].uri
    )
    parts = (
        part
        for uri, scans in scans_by_file
        for part in _build_splits(uri, sizes[uri], scans)[0]
    )
    return RecordIndex(tuple(parts))


def _split_byte_ranges(
    uri: str, offset: int, size: int, part_bytes: int
) -> list[_ByteRange]:
    """Split a file into byte ranges from the line starting at ``offset``, skipping any BOM."""
    with _opened(uri) as file:
        if offset == 0 and file.read(3) == codecs.BOM_UTF8:
            offset = len(codecs.BOM_UTF8)
    starts = range(offset, size, part_bytes)
    return [
        _ByteRange(uri, start, min(start + part_bytes, size), start == offset)
        for start in starts
    ]


def _surveys(spark: SparkSession, ranges: Sequence[_ByteRange]) -> list[Row]:
    scan_task = partial(_scan_range, ranges, CHUNK_BYTES)
    return sorted(
        _run_tasks(spark, len(ranges), scan_task, _RANGE_SCAN_SCHEMA).collect()
    )


def _build_splits(
    uri: str, size: int, scans: Iterable[Row], record_count: int = 0
) -> tuple[list[FileSplit], int | None, int]:
    """Build a file's splits by carrying the quote state from each range scan into the next.

    Returns the splits, the start offset of the last record, and the total record count.
    """
    starts, first_records, in_quotes, last_start = [], [], False, None
    for scan in scans:
        first, last, count, in_quotes = scan.cases[in_quotes]
        # A range containing only the header is merged into the next split.
        if count and not (starts and record_count == 1):
            starts.append(first)
            first_records.append(record_count)
        record_count = record_count + count
        last_start = last if count else last_start
    parts = [
        FileSplit(uri, number, start, stop, first_record, in_quotes and stop == size)
        for number, (start, stop, first_record) in enumerate(
            zip(starts, [*starts[1:], size], first_records)
        )
    ]
    return parts, last_start, record_count


def _run_tasks(
    spark: SparkSession,
    count: int,
    work: Callable[[int], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_index in batch["id"].to_pylist():
                yield from work(task_index)

    return spark.range(count, numPartitions=max(count, 1)).mapInArrow(
        run_partition, schema
    )


class Chunk(NamedTuple):
    """Scanned bytes starting at ``offset``. Each list has one entry per initial quote state.

    ``records`` holds the positions at which a non-empty line starts outside quotes.
    """

    offset: int
    data: np.ndarray
    records: list[np.ndarray]
    ends_inside: list[bool]


def scan_chunk(window: bytes, offset: int, cases: Sequence[bool]) -> Chunk:
    """Find the record starts in ``window``, whose first and last bytes are context only.

    The chunk boundaries must not split a run of quotes. ``cases`` lists the initial quote states
    to evaluate, where ``True`` means inside quotes.
    """
    prev_bytes, data, next_bytes = (
        np.frombuffer(window, np.uint8, len(window) - 2, n) for n in range(3)
    )
    quotes, line_starts = np.flatnonzero(data == _QUOTE), np.flatnonzero(
        prev_bytes == _LF
    )
    line_starts = line_starts[
        (data[line_starts] != _LF)
        & ((data[line_starts] != _CR) | (next_bytes[line_starts] != _LF))
    ]
    run_starts = quotes[prev_bytes[quotes] != _QUOTE]
    run_ends = quotes[next_bytes[quotes] != _QUOTE]
    odd_runs = run_starts[(run_ends - run_starts) % 2 == 0]

    # An odd run that cannot open a field resets the state to outside quotes; the others toggle it.
    # For each prefix of the odd runs, count the toggles since the last reset.
    run_counts = np.arange(len(odd_runs) + 1)
    is_reset = np.append(False, ~np.isin(prev_bytes[odd_runs], [_COMMA, _LF]))
    toggles = run_counts - np.maximum.accumulate(run_counts * is_reset)
    states = [
        (toggles + initial_state * (toggles == run_counts)) % 2 == 1
        for initial_state in cases
    ]
    runs_before_line = odd_runs.searchsorted(line_starts)
    record_starts = [line_starts[~in_quotes[runs_before_line]] for in_quotes in states]
    return Chunk(
        offset, data, record_starts, [bool(in_quotes[-1]) for in_quotes in states]
    )


def _iter_chunks(
    uri: str,
    start: int,
    stop: int,
    at_line_start: bool,
    cases: Sequence[bool],
    size: int,
) -> Iterator[Chunk]:
    """Yield scanned chunks. A run of quotes belongs to the range and chunk in which it starts."""
    with _opened(uri) as file:
        offset = _skip_quote_run(file, start)
        prev_byte = b"\n" if at_line_start else file.read_at(1, offset - 1)
        while offset < stop:
            length = _skip_quote_run(file, min(offset + size, stop)) - offset
            window = prev_byte + file.read_at(length + 1, offset).ljust(
                length + 1, b"\n"
            )
            yield (chunk := scan_chunk(window, offset, cases))
            offset, cases, prev_byte = (
                offset + length,
                chunk.ends_inside,
                chunk.data[-1:].tobytes(),
            )


def _skip_quote_run(file: pa.NativeFile, offset: int) -> int:
    """Return the first offset at or after ``offset`` that does not split a run of quotes."""
    while offset and (
        lookahead := file.read_at(_LOOKAHEAD_BYTES, offset - 1)
    ).startswith(b'""'):
        offset += len(lookahead) - len(lookahead.lstrip(b'"')) - 1
    return offset


def _scan_range(
    ranges: Sequence[_ByteRange], chunk_bytes: int, number: int
) -> Iterator[pa.RecordBatch]:
    results = [{"count": 0, "inside": in_quotes} for in_quotes in QUOTE_STATES]
    for chunk in _iter_chunks(*ranges[number], QUOTE_STATES, chunk_bytes):
        for result, record_starts, in_quotes in zip(
            results, chunk.records, chunk.ends_inside
        ):
            result.update(count=result["count"] + len(record_starts), inside=in_quotes)
            if len(record_starts):
                result.setdefault("first", chunk.offset + int(record_starts[0]))
                result["last"] = chunk.offset + int(record_starts[-1])
    yield pa.record_batch(
        {"range": [number], "cases": pa.array([results], pa.list_(_SCAN_RESULT_TYPE))}
    )


def _read(
    parts: Sequence[FileSplit], header: bytes, chunk_bytes: int, number: int
) -> Iterator[pa.RecordBatch]:
    part = parts[number]
    record_no = part.first_record
    boundaries = np.empty(0, np.int64)
    buffered = []
    for chunk in _iter_chunks(
        part.uri, part.start, part.stop, True, [False], chunk_bytes
    ):
        buffered.append(chunk.data)
        boundaries = np.append(boundaries, chunk.offset + chunk.records[0])
        if chunk.offset + len(chunk.data) == part.stop:
            boundaries = np.append(boundaries, part.stop)
        if (count := len(boundaries) - 1) < 1:
            continue
        data = np.concatenate(buffered)
        offsets = boundaries - boundaries[0]
        if (
            record_no == 0
            and data[: offsets[1]].tobytes().partition(b"\n")[0] != header
        ):
            raise ValueError(f"{part.uri} does not begin with the header {header!r}")
        raw_records = pa.StringArray.from_buffers(
            count, *map(pa.py_buffer, (offsets.astype("i4"), data))
        )
        columns = {
            "record_no": record_no + np.arange(count),
            "start_byte": boundaries[:-1],
            "part_no": np.full(count, part.number, np.int32),
            "record": pc.ascii_rtrim(raw_records, "\r\n"),
            "cut_off": part.cut_off & (boundaries[1:] == part.stop),
        }
        yield pa.record_batch(columns).slice(record_no == 0)
        record_no = record_no + count
        boundaries = boundaries[-1:]
        buffered = [data[offsets[-1] :]]


def _opened(uri: str) -> pa.NativeFile:
    scheme, _, rest = uri.partition(":")
    filesystem, path = pyarrow.fs.FileSystem.from_uri(f"{SCHEMES[scheme]}:{rest}")
    return filesystem.open_input_file(path)
