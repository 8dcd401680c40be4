"""Tests for byte-level BPE, using tiktoken as a reference and exact round trips."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from repovitals.llm import bpe, queries
from repovitals.operators.columns import create_literal_df
from tests.llm.support import (
    clashes_are_kept,
    make_corpus,
    records,
    add_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    get_data_folder,
    get_executed_plan,
    collect_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　᠎\x00.'aZ9é日🙂",
    "  ",
    "'s",
    "'ll",
    " the",
]
TEXTS = (
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join)
    | st.text()
)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_token_ids_offsets_and_decoded_bytes_match_reference(
    tokenizer, encoding, texts
):
    text_array = pa.array(texts, pa.string())
    ids = tokenizer.encode(text_array)
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]
    expected_offsets = [
        span for text in texts for span in tokenizer.library.encode(text).offsets
    ]
    assert list(zip(*tokenizer.spans(text_array, ids))) == expected_offsets


def test_encodes_edge_case_rows(spark, tokenizer, encoding):
    long_text = "word, another and éèê " * 120_000 + "x" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a 🙂"),
        (3, "same"),
        (3, "same"),
        (4, long_text),
    ]
    docs = add_conflicting_columns(make_corpus(spark, rows), "token_ids", "decoded")
    encoded = records(bpe.encode(docs, tokenizer, offsets=True, round_trip=True))
    assert [(row["doc_id"], row["text"]) for row in encoded] == rows
    for row in encoded:
        assert row["token_ids"] == encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"].decode() == (row["text"] or "") and clashes_are_kept(row)
    assert encoded[2]["token_spans"][-1]["end"] == 3


def test_handles_empty_corpus_and_avoids_shuffle(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(make_corpus(spark, []), tokenizer), tokenizer).collect()
        == []
    )
    assert "Exchange" not in get_executed_plan(
        bpe.encode(make_corpus(spark, [(1, "a")]), tokenizer)
    )


def test_decodes_truncated_utf8_and_invalid_ids(spark, tokenizer, encoding):
    ids = encoding.encode_ordinary("a語")
    assert len(ids) > 2
    id_lists = [ids, ids[:-1], None, [], [64, None, -1, 10**6]]
    decoded = bpe.decode(
        create_literal_df(spark, "token_ids array<int>", zip(id_lists)), tokenizer
    )
    assert collect_rows(decoded.select("decoded", "text")) == [
        ("a語".encode(), "a語"),
        (encoding.decode_bytes(ids[:-1]), "a�"),
        (b"", ""),
        (b"", ""),
        ("a���".encode(), "a���"),
    ]


def test_decodes_long_duplicate_rows_with_conflicting_columns(
    spark, tokenizer, encoding
):
    id_lists = [encoding.encode_ordinary("a語 ") * 300_000] * 2
    df = add_conflicting_columns(
        create_literal_df(spark, "token_ids array<int>", zip(id_lists)),
        "decoded",
        "text",
    )
    decoded = records(bpe.decode(df, tokenizer))
    assert [row["text"] for row in decoded] == ["a語 " * 300_000] * 2
    assert all(map(clashes_are_kept, decoded))


def test_query_matches_tiktoken_on_generated_documents(spark, encoding):
    folder, expected = get_data_folder("sf0.01"), []
    for doc_id, text, *_ in collect_rows(
        queries.read_table(spark, folder, "documents")
    ):
        ids = encoding.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, folder), expected)
