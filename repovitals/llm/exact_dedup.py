"""Exact deduplication using progressively costlier keys: length, prefix hash, then full hash.

Most documents are unique on the first two keys and never need a full hash. No text is shuffled,
and everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.llm.columns import sanitized_text
from repovitals.operators.skew import skew_join
from repovitals.sources.storage import scratch_table

PREFIX_CHARS = 128

_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
# Maximum number of 64-bit words in the candidate bitmap, which bounds its broadcast size.
_BITMAP_WORDS = 1 << 21


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space, treating null as empty."""
    return F.regexp_replace(
        sanitized_text(), r"[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))", " "
    )


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    Texts are compared by :func:`normalised_text`, so null equals empty. Each duplicate group keeps
    the row with the smallest ID, reported as ``keep_id``. Exactly one row per group is kept, even
    among identical rows; a row with a null ID is kept only if every ID in its group is null.
    The result does not depend on ``prefix_chars``. ``docs`` is scanned twice.
    """
    passthrough_cols = [name for name in carry if name.lower() not in _RESULT_COLUMNS]
    row_struct = F.struct(
        "doc_id",
        *(F.col("`" + name.replace("`", "``") + "`") for name in passthrough_cols),
    )
    packed_df = docs.select("doc_id", "text", row_struct.alias("row"))

    word_idx, bit_mask = _bitmap_position(F.col("doc_id"))
    joined_df = packed_df.join(
        F.broadcast(_build_candidate_bitmap(docs, prefix_chars)),
        word_idx == F.col("word"),
        "left",
    )
    full_hash = F.when(
        F.col("bits").bitwiseAND(bit_mask) != 0, F.unhex(F.sha2(normalised_text(), 256))
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.monotonically_increasing_id().alias("row_no"),
    )
    hashed_df = scratch_table(
        joined_df.select("row", sort_key.alias("rank"), full_hash.alias("full_hash"))
    )

    candidates_df = hashed_df.filter("full_hash IS NOT NULL")
    group_stats_df = candidates_df.groupBy("full_hash").agg(
        F.expr("min(rank) first"), F.expr("count(*) size")
    )
    grouped_df = skew_join(candidates_df, group_stats_df, "full_hash", "inner")
    singletons_df = hashed_df.filter("full_hash IS NULL").selectExpr(
        "*", "rank first", "1L size"
    )
    result_df = grouped_df.unionByName(singletons_df)
    return result_df.select(
        "row.doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("rank.row_no") == F.col("first.row_no")).alias("kept"),
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` with :func:`find_exact_duplicates`, preserving the input schema."""
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("original"))
    return (
        find_exact_duplicates(packed_df, ["original"])
        .filter("kept")
        .select("original.*")
    )


def _build_candidate_bitmap(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """Build a ``(word, bits)`` bitmap of the document IDs with a non-unique length and prefix.

    Joining on the IDs directly would shuffle the corpus. A false positive from a bit collision
    only costs an unnecessary full hash and never changes the result.
    """
    normalised_df = docs.select("doc_id", normalised_text().alias("text"))
    prefix_hash = F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix_hash")
    keys_df = normalised_df.select(
        "doc_id", F.octet_length("text").alias("length"), prefix_hash
    )
    keys_df = scratch_table(keys_df)

    duplicate_lengths_df = (
        keys_df.groupBy("length").count().filter("count > 1").select("length")
    )
    keys_df = scratch_table(
        skew_join(keys_df, duplicate_lengths_df, "length", "left_semi")
    )
    join_keys = ["prefix_hash", "length"]
    duplicate_prefixes_df = (
        keys_df.groupBy(join_keys).count().filter("count > 1").select(join_keys)
    )
    keys_df = skew_join(keys_df, duplicate_prefixes_df, join_keys, "left_semi")

    word_idx, bit_mask = _bitmap_position(F.col("doc_id"))
    return keys_df.groupBy(word_idx.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    id_hash = F.xxhash64(doc_id)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_hash, 64).cast("int")
    )
    return F.pmod(F.shiftright(id_hash, 6), _BITMAP_WORDS), bit_mask
