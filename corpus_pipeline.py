"""From raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes the session, the previous stage's output, and the directory of the input tables
described in :mod:`repovitals.llm.queries`. All stages but the last preserve the input columns,
regardless of their names. Every stage processes the full text and returns an empty DataFrame for
empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repovitals.llm import bpe, decontamination, line_dedup, near_dedup, toxicity
from repovitals.llm.queries import fit_toxicity, read_table
from repovitals.plans.stages import Stages
from repovitals.session import get_session
from repovitals.sources.storage import new_scratch_path

TOXICITY_TRAINING_CONFIG = toxicity.TrainingConfig()
TOXICITY_THRESHOLD = toxicity.THRESHOLD
# Favour recall: a missed line leaves a fragment that later stages cannot detect as a duplicate.
LINE_MATCH_CONFIG = line_dedup.HIGH_RECALL_CONFIG
SHINGLE_WORDS = near_dedup.SHINGLE_WORDS
MAX_DISTANCE = near_dedup.MAX_DISTANCE
WINDOW_WORDS = decontamination.WINDOW_WORDS


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on ``docs`` and the ``labels`` table, and drop the documents it flags.

    Filtering depends only on the text, so duplicate rows get the same result. Null and empty
    texts are kept.
    """
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels"), TOXICITY_TRAINING_CONFIG
    )
    return toxicity.drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and recompute ``n_chars`` where the text changed.

    Each line is kept in the document with the smallest id, so a duplicate of an earlier document
    becomes empty. The next stage treats all empty documents as one group. Null texts and rows with
    a null id are unchanged, and duplicate rows get the same result.
    """
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped_df = line_dedup.dedup_lines(packed_df, LINE_MATCH_CONFIG)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = F.col("n_lines_removed") > 0
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("row.n_chars"))
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows, then keep the document with the smallest id in each SimHash cluster.

    Null and blank texts form one cluster. Rows with a null id are only dropped as exact duplicates.
    """
    distinct_df = near_dedup.drop_duplicate_rows(docs)
    return near_dedup.drop_near_duplicates(distinct_df, SHINGLE_WORDS, MAX_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Filtering depends only on the text, so duplicate rows get the same result. Null and empty
    texts are kept, and null or empty benchmark items match nothing.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark, WINDOW_WORDS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether decoding restores its text.

    Null and blank texts are dropped because they have no training value. Every other input row
    produces one output row.
    """
    non_blank_df = docs.filter(F.col("text").cast("string").rlike(r"\S"))
    encoded_df = bpe.encode(non_blank_df, bpe.ByteBPE.from_ranks(), round_trip=True)
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as Parquet under ``work``.

    ``work`` defaults to a new shared scratch directory. Pass the same directory to resume a run:
    completed stages are reused unless their inputs, their settings or the vocabulary have changed.
    """
    settings = {
        "toxicity": (TOXICITY_TRAINING_CONFIG, TOXICITY_THRESHOLD),
        "line_dedup": LINE_MATCH_CONFIG,
        "simhash_near_dedup": (SHINGLE_WORDS, MAX_DISTANCE),
        "decontamination": WINDOW_WORDS,
        "byte_bpe": bpe.ByteBPE.from_ranks().digest,
    }
    extra_tables = {"toxicity": ["labels"], "decontamination": ["benchmark"]}
    store = Stages(spark, work or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    source_path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        inputs = [
            source_path,
            *(f"{sf_dir}/{table}.parquet" for table in extra_tables.get(name, ())),
        ]
        docs = store.table(
            name, partial(stage, spark, docs, sf_dir), inputs, settings.get(name)
        )
        source_path = store.path(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("work", help="folder for the output of each stage")
    arguments = parser.parse_args()
    run(get_session(), arguments.input, arguments.work)
