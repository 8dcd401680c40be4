"""Exact and near-duplicate line removal across a corpus.

1. Normalise each line and collapse exact duplicates into their first occurrence.
2. Compute SimHash fingerprints for the distinct lines and join on their pigeonhole blocks.
3. Within each bucket, verify candidate pairs by edit similarity and link the matches.
4. Keep the first occurrence in each connected component.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.functions.arrays import let
from repovitals.llm import arrays
from repovitals.llm.columns import (
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from repovitals.llm.line_links import LineMatchConfig, find_spanning_edges
from repovitals.llm.pigeonhole import compute_fingerprints, hash_words
from repovitals.llm.words import split_unicode_words
from repovitals.operators.components import connected_components
from repovitals.session import releasing_shuffles
from repovitals.sources.storage import scratch_table, store, temporary_folder

# About 99% recall for pairs right at 0.8 similarity, at about twice the runtime.
HIGH_RECALL_CONFIG = LineMatchConfig(blocks=(32, 32))

_LINE_SIGNATURES_SCHEMA = (
    "array<struct<line_no: int, digest: long, digest_end: long, words: binary>>"
)
# Matches any character that is not a delimiter in :func:`~repovitals.llm.words.split_unicode_words`.
_WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\x{2000}-\x{203F}]"


def dedup_lines(
    docs: DataFrame, match_config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Keep one line per duplicate cluster, and add ``n_lines`` and ``n_lines_removed``.

    Lines are split on LF and compared in full, as lowercase words without punctuation. The first
    occurrence in the document with the smallest ID is kept verbatim. Lines with no words, such as
    blank lines, are always kept. Rows are never dropped, even if their text becomes empty. Exact
    duplicates are always found; near-duplicate recall depends on ``match_config``, and there are
    no false positives.

    Null text stays null and, like empty text, has no lines. Rows with a null ID pass through
    unchanged. Rows with the same ID and text count as one document and get the same result;
    different texts with the same ID are separate documents. ``docs`` is scanned twice.
    """
    spark = docs.sparkSession
    with releasing_shuffles(spark), temporary_folder(spark, "lines") as temp_dir:
        lines_df = store(
            distinct_lines(docs, match_config.blocks), temp_dir, "distinct"
        )
        duplicates_df = connected_components(
            find_spanning_edges(lines_df, match_config)
        )
        retained_df = lines_df.select("place").join(
            duplicates_df, F.col("place") == F.col("node"), "left_anti"
        )
        by_document = retained_df.groupBy("place.doc_id", "place.text_hash")
        retained_df = scratch_table(
            by_document.agg(F.collect_list("place.line_no").alias("line_nos"))
        )

    temp_col = unique_column_name(docs, "staying")
    doc_id, text_hash = _document_key()
    join_condition = (doc_id == F.col(temp_col)["doc_id"]) & (
        text_hash == F.col(temp_col)["text_hash"]
    )
    # Use a shuffle hash join to avoid sorting the texts.
    joined_df = docs.join(
        retained_df.select(F.struct("*").alias(temp_col)).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    dedup_result = let(
        F.split(sanitized_text(), "\n"),
        partial(_rebuild_text, F.col(temp_col)["line_nos"]),
    )
    return with_struct_fields(joined_df, dedup_result).drop(temp_col)


def distinct_lines(
    docs: DataFrame, blocks: Sequence[int] = LineMatchConfig.blocks
) -> DataFrame:
    """Return one row per distinct line that contains at least one word.

    Each row has an ``id``, the first occurrence (``place``), SimHash fingerprints (``prints``), the
    word count (``size``) and a four-byte hash per word (``words``). Lines are deduplicated on a
    128-bit digest. The IDs are nondeterministic, so materialise the result before using them.
    """
    signatures = arrays.apply_arrow_udf(
        _compute_line_signatures, sanitized_text(), _LINE_SIGNATURES_SCHEMA
    ).alias("lines")
    signatures_df = docs.filter("doc_id IS NOT NULL").select(
        *_document_key(), signatures
    )
    lines_df = signatures_df.select("doc_id", "text_hash", F.inline("lines"))
    first_occurrence = F.min(F.struct("doc_id", "text_hash", "line_no")).alias("place")
    distinct_df = lines_df.groupBy("digest", "digest_end").agg(
        first_occurrence, F.first("words").alias("words")
    )
    fingerprints = arrays.apply_arrow_udf(
        partial(_prints, blocks), F.col("words"), "binary"
    )
    fingerprints_df = distinct_df.select("place", "words", fingerprints.alias("prints"))
    word_count = (F.length("words") / 4).cast("int")
    return fingerprints_df.withColumns(
        {"id": F.monotonically_increasing_id(), "size": word_count}
    )


def _document_key() -> list[Column]:
    """Return the composite key of ID and text hash, which distinguishes rows that share an ID."""
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return [F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")]


def _rebuild_text(staying: Column, lines: Column) -> Column:
    """Return the deduplicated text and its line counts as a struct.

    ``staying`` holds the line numbers to retain. Lines with no words are always retained.
    """
    text = F.col("text").cast("string")
    line_nos = F.sequence(F.lit(0), F.size(lines) - 1)

    def is_removable(line_no: Column) -> Column:
        return F.isnotnull("doc_id") & F.get(lines, line_no).rlike(_WORD_CHAR_PATTERN)

    def remove_lines(removed_line_nos: Column) -> Column:
        retained_lines = F.transform(
            F.array_except(line_nos, removed_line_nos),
            lambda line_no: F.get(lines, line_no),
        )
        return F.struct(
            F.when(F.size(removed_line_nos) == 0, text)
            .otherwise(F.array_join(retained_lines, "\n"))
            .alias("text"),
            F.when(text != "", F.size(lines))
            .otherwise(0)
            .cast("long")
            .alias("n_lines"),
            F.size(removed_line_nos).cast("long").alias("n_lines_removed"),
        )

    return let(
        F.filter(F.coalesce(F.array_except(line_nos, staying), line_nos), is_removable),
        remove_lines,
    )


def _compute_line_signatures(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    line_offsets = arrays.list_offsets(lines)
    words = split_unicode_words(lines.flatten())
    nonempty_idx = np.flatnonzero(words.counts)
    offsets = np.searchsorted(nonempty_idx, line_offsets)
    normalised_lines = (
        words.each_text()
        .take(nonempty_idx)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, normalised_lines)), np.int64
    )
    word_hashes = hash_words(words).view(np.uint8)
    signatures = arrays.records(
        line_no=(nonempty_idx - np.repeat(line_offsets[:-1], np.diff(offsets))).astype(
            np.int32
        ),
        digest=digests[::2],
        digest_end=digests[1::2],
        words=arrays.from_byte_buffer(
            word_hashes,
            4 * arrays.sizes_to_offsets(words.counts[nonempty_idx]),
            pa.binary(),
        ),
    )
    return arrays.to_list_array(signatures, offsets)


def _prints(blocks: Sequence[int], words: pa.Array) -> pa.Array:
    data, offsets = arrays.to_byte_buffer(words)
    fingerprints = compute_fingerprints(
        data.view(np.uint32), np.diff(offsets) // 4, blocks
    )
    return arrays.from_byte_buffer(
        fingerprints.ravel(), np.arange(len(words) + 1) * sum(blocks), pa.binary()
    )
