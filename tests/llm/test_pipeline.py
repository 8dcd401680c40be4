"""End-to-end pipeline tests on a small corpus with synthetic toxic text, duplicates and benchmark passages."""

from __future__ import annotations

import os
import random
from pathlib import Path

import corpus_pipeline
from repovitals.llm.bpe import DEFAULT_RANKS
from repovitals.operators.columns import create_literal_df
from repovitals.sources.storage import scratch_table
from tests.llm.support import (
    clashes_are_kept,
    make_corpus,
    random_words,
    records,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, texts, toxicity_labels, passages):
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    tables = {
        "documents": add_conflicting_columns(
            create_literal_df(spark, DOCUMENTS_SCHEMA, rows), "score", "n_lines"
        ),
        "labels": create_literal_df(spark, "doc_id long, toxic int", toxicity_labels),
        "benchmark": create_literal_df(
            spark, "item_id long, text string", enumerate(passages)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"].dtypes


def test_pipeline_applies_each_stage_and_reuses_up_to_date_outputs(
    spark, encoding, tmp_path, monkeypatch
):
    rng = random.Random(9)
    texts = {n: " ".join(random_words(rng, 60)) for n in range(100)}
    passage = " ".join(random_words(rng, 15))
    texts |= {n: texts[n] + " grobnak snarfle grobnak" for n in range(0, 100, 5)}
    texts |= {n: texts[n] + "\nSubscribe to our newsletter!" for n in (0, 1, 2)}
    texts[3] += " " + passage.upper()
    # Add an exact duplicate, and one that line dedup misses because its line breaks differ.
    texts |= {101: texts[4], 102: texts[6].replace(" ", "\n", 30), 103: "", 104: None}
    texts[105] = "long " * 250_000
    rows = [*texts.items(), (7, texts[7]), (None, "no id")]
    labels = [(n, int(n % 5 == 0)) for n in range(50)]
    input_dtypes = write_tables(spark, tmp_path, rows, labels, [passage, None])

    result = records(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work"))
    dropped_by_stage = {}
    remaining_ids = {doc_id for doc_id, _ in rows}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/work/{name}")
        rows_by_id = {row["doc_id"]: row for row in records(stage_df)}
        assert stage_df.dtypes == input_dtypes and all(
            map(clashes_are_kept, rows_by_id.values())
        )
        dropped_by_stage[name], remaining_ids = remaining_ids - set(rows_by_id), set(
            rows_by_id
        )
    assert list(dropped_by_stage.values()) == [
        set(range(0, 100, 5)),
        set(),
        {102, 103, 104},
        {3},
    ]
    assert (
        rows_by_id[1]["text"] == texts[1]
        and rows_by_id[2]["text"] == texts[2].split("\n")[0]
    )
    assert (rows_by_id[2]["n_chars"], rows_by_id[101]["text"]) == (
        len(rows_by_id[2]["text"]),
        "",
    )

    assert len(result) == len(rows_by_id) - 1 and {
        row["doc_id"] for row in result
    } == set(rows_by_id) - {101}
    for row in result:
        assert row["token_ids"] == encoding.encode_ordinary(
            rows_by_id[row["doc_id"]]["text"]
        )
        assert row["round_trip"] and row["n_tokens"] == len(row["token_ids"])

    output_paths = set((tmp_path / "work").rglob("*"))
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").count() == len(
        result
    )
    assert set((tmp_path / "work").rglob("*")) == output_paths

    def rerun_and_list_replaced_stages():
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
        return sorted(path.name for path in (tmp_path / "work").glob("_replaced/*/*"))

    other_ranks_path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    (tmp_path / DEFAULT_RANKS).symlink_to(other_ranks_path)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    assert rerun_and_list_replaced_stages() == ["byte_bpe"]
    monkeypatch.setattr(corpus_pipeline, "WINDOW_WORDS", 8)
    assert rerun_and_list_replaced_stages() == [
        "byte_bpe",
        "byte_bpe",
        "decontamination",
    ]


def test_dedup_stages_remove_all_lines_of_near_duplicates(spark):
    rng = random.Random(10)
    originals = {}
    near_duplicates = {}
    for n in range(20):
        lines = [random_words(rng, length) for length in (8, 15, 30, 60, 120)]
        # Build a synthetic near-duplicate by corrupting every seventh word of each line.
        edited = [
            [word + "0" * (i % 7 == 6) for i, word in enumerate(line)] for line in lines
        ]
        originals[n], near_duplicates[100 + n] = (
            "\n".join(map(" ".join, doc_lines)) for doc_lines in (lines, edited)
        )
    docs, stages = make_corpus(
        spark, list((originals | near_duplicates).items())
    ), dict(corpus_pipeline.STAGES)
    for name in ("line_dedup", "simhash_near_dedup"):
        docs = scratch_table(stages[name](spark, docs, ""))
    assert {
        row["doc_id"]: row["text"] for row in records(docs) if row["text"]
    } == originals


def test_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
