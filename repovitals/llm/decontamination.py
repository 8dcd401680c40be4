"""Detect evaluation benchmark contamination in training documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.llm import arrays
from repovitals.llm.columns import (
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from repovitals.llm.words import split_ascii_words
from repovitals.llm.wu_manber import WuManber
from repovitals.sources.storage import scratch_table

WINDOW_WORDS = 10
SHARD_BYTES = 16 << 20

_HITS_SCHEMA = "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag the words in each document that match an n-gram from a benchmark ``(item_id, text)``.

    Text is tokenized on ASCII punctuation and whitespace, with A-Z lowercased. Every n-gram of
    ``window_words`` words in an item is searched for; shorter items are matched in full. Adds
    ``n_words``, ``hit_words`` (zero-based positions of the matched words), their count ``n_hit``,
    the sorted matching ``item_ids`` as strings, and ``contaminated``.

    The benchmark is collected and sent to the tasks in shards of about ``shard_bytes``. A single
    shard needs one corpus scan and no shuffle; each additional shard adds another scan.

    Null and empty texts have no words in either input. Rows are evaluated independently, so
    duplicate rows get the same result. Items that share an ID are listed once, and an item with a
    null ID flags words but is not listed.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be at least 1, not {window_words}")

    def match_shard(shard: DataFrame) -> Column:
        return arrays.apply_arrow_udf(
            _NgramIndex(shard.toArrow(), window_words).hits,
            sanitized_text(),
            _HITS_SCHEMA,
        )

    *other_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)
    flagged_df = with_struct_fields(docs, match_shard(last_shard))
    if other_shards:
        shard_hit_dfs = [
            _contaminated_texts(docs, match_shard(shard)) for shard in other_shards
        ]
        flagged_df = _merge_shard_hits(
            flagged_df, reduce(DataFrame.union, shard_hit_dfs)
        )
    n_hit = F.size("hit_words").cast("long")
    return flagged_df.withColumns({"n_hit": n_hit, "contaminated": n_hit > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving the input schema."""
    packed_df = docs.select("text", F.struct("*").alias("row"))
    flagged_df = find_contamination(packed_df, benchmark, window_words)
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


class _NgramIndex:
    """Inverted index from distinct word n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        items = items.sort_by("item_id")
        words = split_ascii_words(items["text"].combine_chunks())
        ngram_lengths = np.minimum(words.counts, window_words)
        ngrams_per_item = np.where(
            ngram_lengths > 0, words.counts - ngram_lengths + 1, 0
        )
        start_words = arrays.concat_ranges(words.bounds[:-1], ngrams_per_item)
        ngram_lengths = np.repeat(ngram_lengths, ngrams_per_item)
        starts, ends = (
            words.edges[start_words],
            words.edges[start_words + ngram_lengths],
        )

        data = memoryview(words.data)
        digests = (
            xxhash.xxh3_128_digest(data[start:end]) for start, end in zip(starts, ends)
        )
        _, unique_idx, ngram_ids = np.unique(np.fromiter(digests, "S16"), True, True)
        starts, ends = starts[unique_idx].astype(np.int32), ends[unique_idx].astype(
            np.int32
        )
        self._search = WuManber(words.data, starts, ends - starts)
        self._widths = ngram_lengths[unique_idx].astype(np.int32)

        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        item_idx = np.repeat(
            encoded_ids.indices.fill_null(-1).to_numpy(), ngrams_per_item
        )
        self._ids = encoded_ids.dictionary
        self._holders = _distinct_per_group(
            ngram_ids[item_idx >= 0], item_idx[item_idx >= 0], len(unique_idx)
        )

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matching item IDs for each text."""
        words = split_ascii_words(texts)
        match_offsets, ngram_ids = self._search.find(words.data)
        start_words = np.searchsorted(words.edges, match_offsets, "right") - 1
        ngram_lengths = self._widths[ngram_ids]
        text_idx = np.searchsorted(words.bounds, start_words, "right") - 1
        is_valid = (words.edges[start_words] == match_offsets) & (
            start_words + ngram_lengths <= words.bounds[text_idx + 1]
        )
        text_idx = text_idx[is_valid]
        start_words = start_words[is_valid]
        ngram_lengths = ngram_lengths[is_valid]
        ngram_ids = ngram_ids[is_valid]

        hit_positions = arrays.concat_ranges(
            start_words - words.bounds[text_idx], ngram_lengths
        )
        ngrams_by_text = _distinct_per_group(text_idx, ngram_ids, len(texts))
        items_by_ngram = self._holders.take(ngrams_by_text.values)
        item_counts = np.diff(
            arrays.list_offsets(items_by_ngram)[arrays.list_offsets(ngrams_by_text)]
        )
        items_by_text = _distinct_per_group(
            arrays.segment_ids(item_counts),
            items_by_ngram.flatten().to_numpy(),
            len(texts),
        )
        return arrays.records(
            n_words=words.counts,
            hit_words=_distinct_per_group(
                np.repeat(text_idx, ngram_lengths), hit_positions, len(texts)
            ),
            item_ids=arrays.to_list_array(
                self._ids.take(items_by_text.values), arrays.list_offsets(items_by_text)
            ),
        )


def _distinct_per_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Return the sorted distinct values for each group ID."""
    keys = arrays.distinct(group_ids << 32 | values)
    offsets = np.searchsorted(keys, np.arange(n_groups + 1) << 32)
    return arrays.to_list_array(keys.astype(np.int32), offsets)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[DataFrame]:
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = (total_bytes or 0) // shard_bytes + 1
    for shard_id in range(n_shards):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )


def _text_digest() -> Column:
    return F.sha2(sanitized_text(), 256)


def _contaminated_texts(docs: DataFrame, hits: Column) -> DataFrame:
    matched_df = with_struct_fields(docs.select("text"), hits).filter(
        "size(hit_words) > 0"
    )
    distinct_hits_df = matched_df.select(
        _text_digest().alias("digest"), "hit_words", "item_ids"
    ).distinct()
    return scratch_table(distinct_hits_df)


def _merge_shard_hits(flagged_df: DataFrame, shard_hits_df: DataFrame) -> DataFrame:
    """Merge in hits from the other shards. ``shard_hits_df`` has one row per text and shard."""
    fields = ("hit_words", "item_ids")
    temp_col = unique_column_name(flagged_df, "more")
    merged_df = shard_hits_df.groupBy("digest").agg(
        *(F.flatten(F.collect_list(f)).alias(f) for f in fields)
    )
    extra_hits_df = scratch_table(merged_df).select(F.struct("*").alias(temp_col))
    joined_df = flagged_df.join(
        extra_hits_df, _text_digest() == F.col(temp_col)["digest"], "left"
    )
    merged_cols = {
        f: F.sort_array(F.array_union(f, F.coalesce(F.col(temp_col)[f], f)))
        for f in fields
    }
    return joined_df.withColumns(merged_cols).drop(temp_col)
