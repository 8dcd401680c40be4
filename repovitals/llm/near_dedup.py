"""Near-duplicate document detection by grouping SimHash fingerprints on Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.llm.arrays import apply_arrow_udf
from repovitals.llm.columns import unique_column_name, sanitized_text
from repovitals.llm.simhash import compute_majority_bits
from repovitals.llm.vantage import SHARD_SIZE, find_spanning_edges
from repovitals.operators.components import connected_components
from repovitals.operators.skew import skew_join
from repovitals.sources.storage import materialize_with_counts, scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a non-null text column as a signed long.

    Text is split on ASCII whitespace, and A to Z are lowercased. Each shingle of ``shingle_words``
    words, or the whole text if it is shorter, is hashed with XXH64 (seed 42), including repeats. A
    bit is set if it is set in more than half of the hashes, so a text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")
    return apply_arrow_udf(partial(_simhash_batch, width=shingle_words), text, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. The search is exact;
    ``shard_size`` only controls how many fingerprints a task searches at once. Fingerprints are
    deduplicated first, so identical copies add no search cost.

    Null and blank texts have fingerprint zero and are matched like any other. Rows are matched on
    text only, so duplicate rows get the same result, while rows that only share an id may not. Rows
    with a null id are matched too, but ``component_id`` is null only if all ids in the component are.
    """
    doc_id_col = F.col("doc_id").cast("long").alias("doc_id")
    fingerprints = docs.select(
        doc_id_col,
        simhash_fingerprint(sanitized_text(), shingle_words).alias("fingerprint"),
    )
    fingerprints = scratch_table(fingerprints)
    node_expr = "struct(min(doc_id) IS NULL AS unnamed, min(doc_id) AS doc_id, fingerprint) AS node"
    nodes = scratch_table(fingerprints.groupBy("fingerprint").agg(F.expr(node_expr)))

    components = connected_components(
        find_spanning_edges(nodes, max_distance, shard_size)
    )
    joined = nodes.join(
        components.select("node.fingerprint", "component"), "fingerprint", "left"
    )
    component_ids = joined.selectExpr(
        "fingerprint", "coalesce(component, node).doc_id AS component_id"
    )
    groups = skew_join(
        fingerprints, scratch_table(component_ids), "fingerprint", "inner"
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`near_duplicate_groups`.

    Rows are dropped by id, so all rows that share an id are kept if it is the smallest in any
    group. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    keep_flags = groups.groupBy("doc_id").agg(
        F.expr("bool_or(component_id = doc_id) AS stays")
    )
    join_key = unique_column_name(docs, "duplicate")
    duplicates = scratch_table(
        keep_flags.filter("NOT stays").select(F.col("doc_id").alias(join_key))
    )
    return docs.join(duplicates, F.col("doc_id") == F.col(join_key), "left_anti")


def drop_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate on id and text (null-safe). Only rows with a duplicate id are shuffled."""
    join_key = unique_column_name(docs, "shared")
    duplicate_ids = (
        docs.groupBy(F.col("doc_id").alias(join_key))
        .count()
        .filter("count > 1")
        .select(join_key)
    )
    duplicate_ids, counts = materialize_with_counts(duplicate_ids, ids="true")
    if not counts["ids"]:
        return docs
    join_condition = F.col("doc_id").eqNullSafe(F.col(join_key))
    candidates = docs.join(duplicate_ids, join_condition, "left_semi")
    packed = candidates.select("doc_id", "text", F.struct("*").alias("row"))
    deduplicated = packed.dropDuplicates(["doc_id", "text"]).select("row.*")
    return docs.join(duplicate_ids, join_condition, "left_anti").union(deduplicated)


def _simhash_batch(texts: pa.Array, width: int) -> pa.Array:
    hashes = [
        _shingle_hashes(text, width) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(
        compute_majority_bits(np.concatenate(hashes), np.array(list(map(len, hashes))))
    )


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(width, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    return np.fromiter(hashes, np.uint64)
