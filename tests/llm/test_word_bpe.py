"""Test pair-index BPE against the ``tokenizers`` library and a per-word reference merge."""

from __future__ import annotations

import hashlib
import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from repovitals.llm import plain_pieces, queries
from repovitals.llm.pair_index import MergeTable, PairIndex
from repovitals.llm.word_bpe import DEFAULT_VOCABULARY, WordBPE, decode, encode
from repovitals.operators.columns import create_literal_df
from tests.llm.support import (
    clashes_are_kept,
    make_corpus,
    random_words,
    records,
    add_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    get_data_folder,
    get_executed_plan,
    collect_rows,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\f\0\x1c\x85\xa0\u2003\u3000\u200b\u0301\u0338",
    *"aeésΣςİẞﬁ한\u1112\u1161日🙂7²'.<|>",
    *("'S", "'ll", "the", "</w>", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture(scope="module")
def vocabulary():
    return WordBPE.from_file()


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def reference_merge_word(word, merges):
    ranks = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        (_, merged_id), pos = min(candidates)
        word = [*word[:pos], merged_id, *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(20))
def test_single_pass_merge_matches_per_word_reference(seed):
    rng, merges = random.Random(seed), []
    for merged_id in range(2, 14):
        unused_pairs = sorted(
            set(product(range(merged_id), repeat=2)) - {merge[:2] for merge in merges}
        )
        merges.append((*min(rng.sample(unused_pairs, 3), key=max), merged_id))
    words = [rng.choices([0, 1], [3, 1], k=rng.randrange(30)) for _ in range(200)]
    index = PairIndex(
        np.concatenate(words), np.array(list(map(len, words))), MergeTable(merges)
    )
    tokens, offsets = index.merge_all()
    merged = [list(tokens[start:stop]) for start, stop in pairwise(offsets)]
    assert merged == [reference_merge_word(word, merges) for word in words]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_round_trip_matches_reference_for_arbitrary_text(library, vocabulary, texts):
    ids = pa.concat_arrays(list(vocabulary.encode(pa.array(texts))))
    actual = zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist())
    assert list(actual) == [reference_round_trip(library, text) for text in texts]


def test_vectorised_split_matches_reference_for_plain_letters_and_punctuation(
    library, vocabulary
):
    letters = plain_pieces.LETTERS
    punctuation = plain_pieces.PUNCTUATION
    pieces = [*map("".join, product(letters, letters + punctuation)), *letters]
    pieces += map("".join, product("sT", punctuation, punctuation))
    assert plain_pieces.plain_piece_mask(pa.array(pieces)).all()
    assert not plain_pieces.plain_piece_mask(
        pa.array(["", "it's", "a1", "e\u0301", "ΟΣ", "İ", "a\n"])
    ).any()
    text = " ".join(pieces)
    assert next(vocabulary.encode(pa.array([text]))).to_pylist() == [
        reference_round_trip(library, text)[0]
    ]


@pytest.mark.parametrize("change", ["normalizer", "added_tokens"])
def test_custom_tokenizer_rules_disable_vectorised_split(library, change):
    config = json.loads(library.to_str())
    plain_token = {
        **config["added_tokens"][0],
        "id": library.get_vocab_size(),
        "content": "ab!",
    }
    config[change] = (
        None if change == "normalizer" else [*config["added_tokens"], plain_token]
    )
    config_json = json.dumps(config)
    text = "Crab!! CAKES."
    expected, _ = reference_round_trip(tokenizers.Tokenizer.from_str(config_json), text)
    assert next(WordBPE(config_json).encode(pa.array([text]))).to_pylist() == [expected]
    assert expected != reference_round_trip(library, text)[0]


@pytest.mark.parametrize("index_bytes", [10, 1 << 24])
def test_encodes_edge_case_rows(spark, library, vocabulary, index_bytes):
    texts = [
        None,
        "",
        " \n ",
        "It's <|endoftext|>twice",
        "It's <|endoftext|>twice",
        "a" * 200_001,
    ]
    texts += [
        "".join(EDGE_CASE_FRAGMENTS),
        " ".join(random_words(random.Random(1), 2000) * 150),
    ]
    docs = add_conflicting_columns(
        make_corpus(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    result = encode(docs, vocabulary, round_trip=True, index_bytes=index_bytes)
    actual = records(result)
    expected = [reference_round_trip(library, text) for text in texts]
    assert [(row["token_ids"], row["decoded"]) for row in actual] == expected
    assert all(
        clashes_are_kept(row) and row["n_tokens"] == len(row["token_ids"])
        for row in actual
    )


def test_decodes_edge_case_token_lists(spark, library, vocabulary):
    ids = reference_round_trip(library, "Crème BRÛLÉE, 日本!")[0]
    token_lists = [None, [], [None, -1, 10**6], [ids[0], 10**6, *ids[1:]], ids * 50_000]
    df = add_conflicting_columns(
        create_literal_df(spark, "token_ids array<int>", zip(token_lists)), "decoded"
    )
    actual = records(decode(df, vocabulary))
    expected_text = library.decode(ids)
    assert [row["decoded"] for row in actual] == [
        "",
        "",
        "",
        expected_text,
        " ".join([expected_text] * 50_000),
    ]
    assert all(map(clashes_are_kept, actual))
    assert (
        records(decode(df, vocabulary, readable=True))[3]["decoded"]
        == "crème brûlée , 日本 !"
    )


def test_empty_corpus_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(make_corpus(spark, []), vocabulary), vocabulary).collect() == []
    )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="later merge"):
        MergeTable([(0, 3, 2), (0, 1, 3)])
    with pytest.raises(ValueError, match="must"):
        WordBPE.from_file(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_round_trip_query_matches_reference(spark, library):
    def build_expected_row(doc_id, text):
        ids, decoded = reference_round_trip(library, text)
        payloads = np.array(ids, "<u4").tobytes(), decoded.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    folder = get_data_folder("sf0.01")
    docs = collect_rows(
        queries.read_table(spark, folder, "documents").select("doc_id", "text")
    )
    result = queries.word_bpe_round_trip(spark, folder)
    assert_rows_equal(result, [build_expected_row(*row) for row in docs])
    assert "Exchange" not in get_executed_plan(result)
