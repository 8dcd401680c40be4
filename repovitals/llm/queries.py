"""Queries that run each operator with its default settings on a folder of Parquet tables.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, toxic)``,
``benchmark (item_id, text)`` and ``pages (page_id, url, html)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repovitals.llm import bpe, word_bpe
from repovitals.llm.decontamination import find_contamination
from repovitals.llm.exact_dedup import find_exact_duplicates, normalised_text
from repovitals.llm.fill_in_middle import fill_in_middle, restore_original_text
from repovitals.llm.lexical_search import search
from repovitals.llm.line_dedup import dedup_lines
from repovitals.llm.near_dedup import near_duplicate_groups
from repovitals.llm.pseudonyms import pseudonymise
from repovitals.llm.token_counts import count_tokens_by_section
from repovitals.llm.toxicity import ToxicityModel, TrainingConfig, score_toxicity
from repovitals.llm.warc import WarcArchive
from repovitals.sources.storage import new_scratch_path

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.repovitals.pseudonyms.secret"
DEMO_SECRET = "public demonstration key"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    deduplicated = dedup_lines(read_table(spark, folder, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_lines_removed")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode(docs, bpe.ByteBPE.from_ranks(), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.expr(
            "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total token count and its breakdown by line."""
    token_counts = count_tokens_by_section(
        read_table(spark, folder, "documents"), bpe.ByteBPE.from_ranks()
    )
    return token_counts.select("doc_id", "n_tokens", "sections")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap with benchmark items, and the items matched."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical copy, duplicate group size and normalised text digest."""
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn("text_sha256", F.sha2(normalised_text(), 256))
    return find_exact_duplicates(docs, carry=["text_sha256"])


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the key set in :data:`SECRET_CONF_KEY`."""
    key = spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET)
    if key == DEMO_SECRET:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONF_KEY
        )
    pseudonymised = pseudonymise(read_table(spark, folder, "documents"), key)
    return pseudonymised.select("doc_id", "text", "n_findings", "findings")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% ``held_out`` split."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, look each up by URL, and return its record metadata."""
    pages = read_table(spark, folder, "pages")
    archive = WarcArchive.write(pages, new_scratch_path(spark, "web-archive"))
    return archive.lookup(pages).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and restored text."""
    return restore_original_text(
        fill_in_middle(read_table(spark, folder, "documents"))
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word-end BPE token count, with digests of the ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    tokenizer = word_bpe.WordBPE.from_file()
    return word_bpe.encode(docs, tokenizer, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_search_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return search(
        *(read_table(spark, folder, name) for name in ("documents", "benchmark"))
    )


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set for the toxicity model."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model, excluding both the text and the labels of held-out documents."""
    is_train = ~is_held_out()
    return ToxicityModel.from_labels(
        docs.filter(is_train), labels.filter(is_train), config
    )
