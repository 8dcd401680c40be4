"""Read records from large CSV files that are compressed or accessible only through Spark.

Tasks cannot seek in these files, as :mod:`~repovitals.sources.record_index` requires. But Spark
can read them as lines: in many blocks if uncompressed or bzip2, in a single block if gzip.

1. The lines are stored in small chunks. Each stores its initial quote state and the number of
   preceding records in its block, for both initial states of the block (outside or inside quotes).
2. Chaining the blocks resolves the actual initial state of each.
3. Any task can then split any chunk into records. Only the first and last fragments of a chunk are
   shuffled, to reassemble records that span chunks.

Each file is therefore decompressed only once, and even gzip files are parsed in parallel.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from repovitals.sources import files
from repovitals.sources.record_index import (
    QUOTE_STATES,
    UnterminatedQuoteError,
    scan_chunk,
)
from repovitals.sources.storage import new_scratch_path, read_parquet_with_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark reads thousands of rows per batch, so each chunk must be small.
CHUNK_BYTES = 32 << 10

_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(("block", "offset", "size"), pa.int64()),
        **dict.fromkeys(("begins_inside", "ends_inside"), pa.list_(pa.bool_())),
        **dict.fromkeys(("records_before", "records"), pa.list_(pa.int64())),
        "data": pa.binary(),
    }
)
_FRAGMENT_SCHEMA = "file_no int, record_no long, start_byte long, record string"

# A file path and the byte offset at which Spark started reading the block.
BlockKey = tuple[str, int]


class _BlockStart(NamedTuple):
    """The file number, byte offset, quote state and record count at the start of a block."""

    file_no: int
    byte: int = 0
    inside: bool = False
    records: int = 0


def read_decompressed_records(
    spark: SparkSession,
    paths: Sequence[str],
    header: str,
    part_bytes: int,
    tolerant: bool = False,
) -> DataFrame:
    """Read records like :meth:`RecordIndex.records`, from any files that Spark can read as text.

    ``start_byte`` is the offset in the decompressed text, excluding any BOM, and ``part_no`` is
    ``start_byte // part_bytes``. The chunks stay in the shared folder until the application exits.
    """
    chunks_df = _materialize_chunks(spark, paths, part_bytes)
    block_starts, file_ends = _resolve_block_offsets(chunks_df)
    is_truncated = F.lit(False)
    for file, end in file_ends.items():
        if end.inside:
            if not tolerant:
                raise UnterminatedQuoteError.unclosed(file)
            is_truncated |= (F.col("file_no") == end.file_no) & (
                F.col("record_no") == end.records - 1
            )
    split = partial(_split_chunks, block_starts, header.encode())
    interior_df, boundary_df = (
        chunks_df.mapInArrow(partial(split, boundary_only), _FRAGMENT_SCHEMA)
        for boundary_only in (False, True)
    )

    sorted_fragments = F.array_sort(F.collect_list(F.struct("start_byte", "record")))
    reassembled_df = boundary_df.groupBy("file_no", "record_no").agg(
        F.min("start_byte").alias("start_byte"),
        F.array_join(sorted_fragments["record"], "").alias("record"),
    )
    records_df = interior_df.unionByName(reassembled_df).where("record_no > 0")
    return records_df.select(
        "record_no",
        "start_byte",
        F.expr(f"int(start_byte DIV {part_bytes}) AS part_no"),
        F.rtrim(F.make_valid_utf8("record"), F.lit("\r\n")).alias("record"),
        is_truncated.alias("cut_off"),
    )


def _materialize_chunks(
    spark: SparkSession, paths: Sequence[str], part_bytes: int
) -> DataFrame:
    lines_df = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "binary(value) AS line",
    )
    chunk_bytes = min(part_bytes, CHUNK_BYTES)
    folder = new_scratch_path(spark, "unpacked")
    chunks_df = lines_df.mapInArrow(
        partial(_pack_chunks, chunk_bytes), from_arrow_schema(_CHUNK_SCHEMA)
    )
    chunks_df.write.option("maxRecordsPerFile", part_bytes // chunk_bytes).parquet(
        folder
    )
    files.discard_at_exit(spark, folder)
    return read_parquet_with_schema(spark, folder, chunks_df.schema)


def _pack_chunks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_key, line_groups in groupby(
        _group_lines_by_block(batches), itemgetter(0)
    ):
        offset, quote_states, records_before = 0, QUOTE_STATES, [0, 0]
        for _, lines in line_groups:
            rows = []
            for data in _join_lines(lines, size):
                chunk = scan_chunk(b"\n%b\n" % data, offset, quote_states)
                record_counts = [len(starts) for starts in chunk.records]
                metadata = (
                    quote_states,
                    chunk.ends_inside,
                    records_before,
                    record_counts,
                )
                rows.append((*block_key, offset, len(data), *metadata, data))
                offset = offset + len(data)
                quote_states = chunk.ends_inside
                records_before = [
                    total + count for total, count in zip(records_before, record_counts)
                ]
            yield pa.record_batch(list(zip(*rows)), _CHUNK_SCHEMA)


def _group_lines_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[BlockKey, pa.Array]]:
    """Split batches by block, since a task may read several blocks and a batch may span them."""
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends for name in ("file", "block")
        )
        for start, stop in pairwise([0, *np.union1d(*run_ends).tolist()]):
            block_key = batch["file"][start].as_py(), batch["block"][start].as_py()
            yield block_key, batch["line"][start:stop]


def _join_lines(lines: pa.Array, size: int) -> Iterator[bytes]:
    """Concatenate whole lines, with their line breaks, into chunks of about ``size`` bytes."""
    lengths = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
    group_starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // size, prepend=-1)
    )
    groups = pa.ListArray.from_arrays(
        np.append(group_starts, len(lines)).astype(np.int32), lines
    )
    return (text.as_py() + b"\n" for text in pc.binary_join(groups, b"\n"))


def _resolve_block_offsets(
    chunks_df: DataFrame,
) -> tuple[dict[BlockKey, _BlockStart], dict[str, _BlockStart]]:
    """Return each block's start and each file's end. Collects about one row per read task."""
    blocks_df = chunks_df.groupBy("file", "block").agg(
        F.expr("sum(size) AS size"),
        F.expr("max_by(ends_inside, offset) AS ends_inside"),
        F.expr("array(sum(records[0]), sum(records[1])) AS records"),
    )
    block_starts, file_ends = {}, {}
    for file_no, (file, file_blocks) in enumerate(
        groupby(sorted(blocks_df.collect()), attrgetter("file"))
    ):
        cursor = _BlockStart(file_no)
        for block in file_blocks:
            block_starts[file, block.block], record_count = (
                cursor,
                cursor.records + block.records[cursor.inside],
            )
            cursor = _BlockStart(
                file_no,
                cursor.byte + block.size,
                block.ends_inside[cursor.inside],
                record_count,
            )
        file_ends[file] = cursor
    return block_starts, file_ends


def _split_chunks(
    block_starts: Mapping[BlockKey, _BlockStart],
    header: bytes,
    boundary_only: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each chunk at record starts and yield its boundary fragments or interior records."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        block_start = block_starts[row["file"], row["block"]]
        data = row["data"]
        record_starts = scan_chunk(
            b"\n%b\n" % data, 0, [row["begins_inside"][block_start.inside]]
        ).records[0]
        first_record = block_start.records + row["records_before"][block_start.inside]
        if (
            first_record == 0
            and len(record_starts)
            and not data.startswith(header + b"\n", record_starts[0])
        ):
            raise ValueError(f"{row['file']} does not begin with the header {header!r}")

        offsets = np.concatenate([[0], record_starts, [len(data)]])
        count = len(record_starts) + 1
        buffers = map(pa.py_buffer, (offsets.astype(np.int32), data))
        fragments = {
            "file_no": np.full(count, block_start.file_no, np.int32),
            "record_no": first_record - 1 + np.arange(count),
            "start_byte": block_start.byte + row["offset"] + offsets[:-1],
            "record": pa.StringArray.from_buffers(count, *buffers),
        }
        indices = (
            np.unique([0, count - 1]) if boundary_only else np.arange(1, count - 1)
        )
        yield pa.record_batch(fragments).take(indices)
