"""Tests for SimHash grouping and vantage-point tree search against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from repovitals.llm import queries, vantage
from repovitals.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from repovitals.operators.columns import create_literal_df
from tests.llm.support import (
    clashes_are_kept,
    make_corpus,
    random_words,
    records,
    brute_force_components,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_folder, collect_rows


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def expected_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [simhash(text) for _, text in rows]
    roots = brute_force_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        (row[0], fingerprint, rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]


def make_clustered_fingerprints(count):
    """Generate a random walk of single-bit flips with occasional jumps, plus all 9-bit values."""
    rng, fingerprints = random.Random(2), [0]
    for _ in range(count):
        flip_mask = (
            1 << rng.randrange(64) if rng.random() < 0.7 else rng.getrandbits(64)
        )
        fingerprints.append(fingerprints[-1] ^ flip_mask)
    return np.unique(np.array([*fingerprints, *range(512)], np.uint64).view(np.int64))


def brute_force_close_pairs(fingerprints, max_distance):
    is_close = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    return {
        (fingerprints[a], fingerprints[b])
        for a, b in zip(*np.nonzero(np.triu(is_close, 1)))
    }


@pytest.mark.parametrize("max_distance", [0, 2, 7])
def test_vp_tree_finds_all_close_pairs(max_distance):
    fingerprints = make_clustered_fingerprints(3000)
    batches = vantage.iter_close_pair_indices(fingerprints, max_distance)
    actual = {
        pair for a, b in batches for pair in zip(fingerprints[a], fingerprints[b])
    }
    assert actual == brute_force_close_pairs(fingerprints, max_distance)


def test_vp_tree_prunes_most_comparisons(monkeypatch):
    comparison_counts = []
    original_distance = vantage.bit_distance

    def spy_distance(a, b):
        comparison_counts.append(np.broadcast(a, b).size)
        return original_distance(a, b)

    monkeypatch.setattr(vantage, "bit_distance", spy_distance)
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    assert not list(vantage.iter_close_pair_indices(fingerprints, 2))
    assert sum(comparison_counts) < len(fingerprints) ** 2 / 30


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_pairs_across_shards(spark):
    fingerprints = make_clustered_fingerprints(1500)
    df = create_literal_df(spark, "fingerprint long", zip(fingerprints))
    assert sorted(collect_rows(vantage.find_close_pairs(df, 2, 60))) == sorted(
        brute_force_close_pairs(fingerprints, 2)
    )


@pytest.mark.usefixtures("as_if_large")
def test_groups_transitive_matches_duplicates_and_edge_case_rows(spark):
    rng, texts = random.Random(3), []
    for _ in range(4):
        words = random_words(rng, 400)
        for _ in range(30):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    texts += [
        None,
        "",
        " \t\n",
        "one",
        "ONE ",
        "one two",
        "É",
        "é",
        "a\x1fb",
        "x y z " * 200_000,
    ]
    rows = [*enumerate(texts + ["a copy"] * 70, start=-5)]
    rows += [
        rows[9],
        (7, "another text with this id"),
        (None, "a copy"),
        (None, "alone"),
    ]
    groups_df = near_duplicate_groups(
        add_conflicting_columns(make_corpus(spark, rows), "fingerprint"), shard_size=16
    )
    expected = expected_groups(rows)
    assert (
        len({group_id for *_, group_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 20
    )
    assert_rows_equal(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in collect_rows(groups_df)
        ],
        expected,
    )


def test_retains_one_document_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (5, None),
        (4, ""),
        (None, "a b"),
        (5, "own"),
    ]
    deduped_rows = records(
        drop_near_duplicates(add_conflicting_columns(make_corpus(spark, rows)))
    )
    assert_rows_equal([(row["doc_id"], row["text"]) for row in deduped_rows], rows[1:])
    assert all(map(clashes_are_kept, deduped_rows))


def test_handles_empty_corpus(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_on_generated_documents(spark):
    folder = get_data_folder("sf0.01")
    rows = collect_rows(
        queries.read_table(spark, folder, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(rows)
    ]
    assert_rows_equal(queries.simhash_groups(spark, folder), expected)
