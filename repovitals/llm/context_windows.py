"""Fill-in-the-middle (FIM) examples that fit a model's context window at any document length.

If FIM is applied to a long document before chunking it to the context length, its prefix, suffix
and middle end up in different examples, and none of them teaches infilling. So the document is
chunked first, with the same SWAR operations on 64-bit words, and FIM is applied to each window.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repovitals.llm import arrays, swar
from repovitals.llm.columns import unique_column_name, sanitized_text
from repovitals.llm.fill_in_middle import (
    UNIT_BOUNDARY_MATCHERS,
    InfillingConfig,
    fill_in_middle,
)

_MAX_UTF8_CHAR_BYTES = 4


def fill_in_windows(
    docs: DataFrame, max_bytes: int, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Explode each text into windows, indexed from 0 by ``window_no``, and apply ``fill_in_middle``.

    ``text`` is replaced by the window: as many whole units as fit in ``max_bytes``, excluding
    sentinels. A longer unit is split at a character boundary. A document's windows concatenate to
    its full text, and each window is sampled independently. No shuffle is needed.

    A null or empty text yields one empty window. Rows with the same id and text get the same
    windows, a null id is hashed as an empty string, and other columns are repeated for each window.
    """
    if max_bytes < _MAX_UTF8_CHAR_BYTES:
        raise ValueError(
            f"max_bytes must be at least {_MAX_UTF8_CHAR_BYTES}, not {max_bytes}"
        )
    index_col, window_col, doc_id_col = (
        unique_column_name(docs, name) for name in ("number", "window", "document")
    )
    split_fn = partial(_split_into_windows, config.unit, max_bytes)
    windows = F.posexplode(
        arrays.apply_arrow_udf(split_fn, sanitized_text(), "array<string>")
    )
    window_key = F.concat_ws(
        "", F.col("doc_id").cast("string"), F.lit(":"), F.col(index_col)
    )
    examples_df = docs.select("*", windows.alias(index_col, window_col)).withColumns(
        {doc_id_col: F.col("doc_id"), "doc_id": window_key, "text": F.col(window_col)}
    )
    output_columns = {"doc_id": F.col(doc_id_col), "window_no": F.col(index_col)}
    return (
        fill_in_middle(examples_df, config)
        .withColumns(output_columns)
        .drop(index_col, window_col, doc_id_col)
    )


def _split_into_windows(unit: str, max_bytes: int, texts: pa.Array) -> pa.ListArray:
    """Split texts into windows; each iteration advances every text whose remainder is too long."""
    data, offsets = arrays.to_byte_buffer(texts)
    words = swar.to_uint64_words(data)
    unit_index, char_index = (
        swar.RankIndex(UNIT_BOUNDARY_MATCHERS[unit_type](words))
        for unit_type in (unit, "character")
    )
    row_ids = np.arange(len(texts))
    positions = offsets[:-1]
    window_starts = [(row_ids, positions)]
    while (too_long := offsets[row_ids + 1] - positions > max_bytes).any():
        row_ids = row_ids[too_long]
        limits = positions[too_long] + max_bytes
        last_unit = unit_index.rank(limits)
        has_unit = last_unit > unit_index.rank(positions[too_long])
        positions = char_index.select(char_index.rank(limits)) + 1
        positions[has_unit] = unit_index.select(last_unit[has_unit]) + 1
        window_starts.append((row_ids, positions))
    row_ids, starts = map(np.concatenate, zip(*window_starts))
    windows = arrays.from_byte_buffer(data, np.append(np.sort(starts), len(data)))
    return arrays.to_list_array(windows, arrays.sizes_to_offsets(np.bincount(row_ids)))
