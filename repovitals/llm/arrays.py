"""NumPy views of Arrow batches, and helpers for running UDFs on batches of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 20

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``sizes[i]`` values from ``starts[i]``, spaced ``step`` apart."""
    offsets = sizes_to_offsets(sizes) * step
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(0, offsets[-1], step)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` at high cardinality."""
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; a larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array without nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1].astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array without copying the data; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offset of each list in ``lists.flatten()``. Null lists are treated as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return an array whose element ``i`` is ``data[i : i + 8]`` as a zero-padded uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about ``max_size`` bytes or list elements, never splitting a value.

    Structs are sized by their first field.
    """
    sized_values = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(sized_values.type)
        else pc.binary_length
    )
    for chunk in chunk_by_size(
        length_fn(sized_values).fill_null(0).to_numpy(), max_size
    ):
        yield values[chunk]


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    max_size: int = SLICE_SIZE,
) -> Column:
    """Apply an array-to-array function to a column, using :func:`iter_slices` to bound memory.

    Only that column is sent to Python. The UDF is marked nondeterministic so that Spark does not
    re-evaluate it in a downstream filter.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, max_size))

    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a function to each partition's row tuples, using Arrow batches of bounded size."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            step = max(1, len(batch) * SLICE_SIZE // max(1, batch.nbytes))
            for start in range(0, len(batch), step):
                yield from zip(
                    *(column.to_pylist() for column in batch[start : start + step])
                )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffered_bytes += sum(map(sys.getsizeof, row))
            if buffered_bytes >= 4 * SLICE_SIZE:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return df.mapInArrow(apply, output_schema)
