"""Token counts per document field or section.

Encoding sections separately gives incorrect counts because tokens can cross section boundaries.
Instead, each document is encoded once and its tokens are joined to sections by character offset.
Both sides of this interval join are in the same row, so no shuffle is needed.

``rule`` selects the character that determines which section a boundary-crossing token belongs to:

- ``"first"``: its first character.
- ``"middle"``: its middle character (the later one for even lengths). A token that crosses two
  sections is assigned to the one with the larger overlap.
- ``"last"``: its last character.

Each token is therefore counted exactly once if the sections cover the text without overlapping.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.functions.arrays import let, prefix_sums
from repovitals.llm import arrays
from repovitals.llm.bpe import ByteBPE
from repovitals.llm.columns import (
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)

ASSIGNMENT_RULES = ("first", "middle", "last")

_SPANS_SCHEMA = "array<struct<name: string, start: int, end: int>>"
_COUNTS_SCHEMA = """struct<n_tokens: long, sections: array<struct<
    name: string, start: int, end: int, n_tokens: long, n_crossing: long>>>"""
_SLICE_BYTES = 2 << 20


def count_tokens_by_section(
    docs: DataFrame,
    tokenizer: ByteBPE,
    spans: Column | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Add ``n_tokens`` and ``sections`` columns, using :func:`line_spans` as the default spans.

    ``spans`` is an array of ``(name, start, end)`` character ranges with an exclusive end. Each is
    returned with its own ``n_tokens`` and with ``n_crossing``, the number of tokens that only
    partially overlap it. Spans may be unordered, overlap or leave gaps. They are clipped to the
    text, and a null start or end defaults to the start or end of the text.

    Null and empty texts have zero tokens, null spans produce no sections, and duplicate rows get
    identical results.
    """
    return _with_token_counts(
        docs,
        sanitized_text(),
        line_spans() if spans is None else spans,
        tokenizer,
        rule,
    )


def count_tokens_by_field(
    rows: DataFrame,
    tokenizer: ByteBPE,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "middle",
) -> DataFrame:
    """Like :func:`count_tokens_by_section`, but for the concatenation of several columns.

    Each field and its trailing separator form one section. Null fields are treated as empty.
    """
    parts = [F.concat(sanitized_text(field), F.lit(separator)) for field in fields[:-1]]
    parts.append(sanitized_text(fields[-1]))
    spans, start = [], F.lit(0)
    for field, part in zip(fields, parts):
        spans.append(_make_span(F.lit(field), start, start + F.length(part)))
        start += F.length(part)
    return _with_token_counts(rows, F.concat(*parts), F.array(*spans), tokenizer, rule)


def line_spans() -> Column:
    """Return one span per line of ``text``, including its line break.

    The first span is named ``lead`` and the rest are named ``body``.
    """

    def build_spans(ends: Column) -> Column:
        def build_line_span(end: Column, index: Column) -> Column:
            name = F.when(index == 0, "lead").otherwise("body")
            return _make_span(name, F.get(ends, index - 1), end)

        return F.transform(ends, build_line_span)

    lengths = F.transform(
        F.split(sanitized_text(), "\n"), lambda line: F.length(line) + 1
    )
    return let(prefix_sums(lengths), build_spans)


def _make_span(name: Column, start: Column, end: Column) -> Column:
    return F.struct(name.alias("name"), start.alias("start"), end.alias("end"))


def _with_token_counts(
    rows: DataFrame, text: Column, spans: Column, tokenizer: ByteBPE, rule: str
) -> DataFrame:
    if rule not in ASSIGNMENT_RULES:
        raise ValueError(f"rule must be one of {ASSIGNMENT_RULES}, not {rule!r}")
    udf_input = F.struct(text.alias("text"), spans.cast(_SPANS_SCHEMA).alias("spans"))
    # Spark cannot pass nested lambdas to a Python UDF; the explode stops them from being inlined.
    temp_col = unique_column_name(rows, "spanned")
    input_df = rows.withColumn(temp_col, F.explode_outer(F.array(udf_input)))
    count_fn = partial(_count_span_tokens, tokenizer=tokenizer, rule=rule)
    counts = arrays.apply_arrow_udf(
        count_fn, F.col(temp_col), _COUNTS_SCHEMA, _SLICE_BYTES
    )
    return with_struct_fields(input_df, counts).drop(temp_col)


def _count_span_tokens(rows: pa.StructArray, tokenizer: ByteBPE, rule: str) -> pa.Array:
    """Count tokens per span by binary search over offsets into the batch's concatenated texts."""
    texts, spans = rows.flatten()
    token_ids = tokenizer.encode(texts)
    n_tokens = np.diff(arrays.list_offsets(token_ids))
    lengths = pc.utf8_length(texts).to_numpy()
    text_offsets = arrays.sizes_to_offsets(lengths)[:-1]
    starts, ends = (
        offsets + np.repeat(text_offsets, n_tokens)
        for offsets in tokenizer.spans(texts, token_ids)
    )
    anchors = (
        starts
        if rule == "first"
        else ends - 1 if rule == "last" else (starts + ends) // 2
    )

    names, local_starts, local_ends = spans.flatten().flatten()
    text_idx = arrays.segment_ids(np.diff(arrays.list_offsets(spans)))
    local_starts = np.clip(local_starts.fill_null(0).to_numpy(), 0, lengths[text_idx])
    local_ends = np.clip(
        local_ends.fill_null(np.iinfo(np.int32).max).to_numpy(),
        local_starts,
        lengths[text_idx],
    )
    span_starts = text_offsets[text_idx] + local_starts
    span_ends = text_offsets[text_idx] + local_ends

    n_overlapping = np.searchsorted(starts, span_ends) - np.searchsorted(
        ends, span_starts, "right"
    )
    n_contained = np.searchsorted(ends, span_ends, "right") - np.searchsorted(
        starts, span_starts
    )
    sections = arrays.records(
        name=names,
        start=local_starts.astype(np.int32),
        end=local_ends.astype(np.int32),
        n_tokens=np.searchsorted(anchors, span_ends)
        - np.searchsorted(anchors, span_starts),
        n_crossing=np.where(
            span_starts < span_ends, n_overlapping - np.maximum(n_contained, 0), 0
        ),
    )
    sections = arrays.to_list_array(sections, arrays.list_offsets(spans))
    return arrays.records(n_tokens=n_tokens, sections=sections)
