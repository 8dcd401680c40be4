"""Tests for fuzzy line deduplication and its components against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repovitals.llm import edit_distance, line_links, pigeonhole, queries
from repovitals.llm.arrays import mix64
from repovitals.llm.buckets import compare_in_buckets
from repovitals.llm.line_dedup import (
    HIGH_RECALL_CONFIG,
    LineMatchConfig,
    dedup_lines,
    distinct_lines,
)
from repovitals.llm.line_links import (
    LineUnionFind,
    CandidateMarker,
    find_spanning_edges,
)
from repovitals.llm.pigeonhole import (
    CandidateSearch,
    compute_fingerprints,
    max_hamming_distance,
)
from repovitals.llm.simhash import compute_majority_bits
from repovitals.sources.storage import scratch_table
from tests.llm.support import (
    clashes_are_kept,
    make_corpus,
    random_words,
    records,
    brute_force_components,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_folder, collect_rows

# For tests that need full recall at exactly 0.8 similarity, where the default misses a few pairs.
EXHAUSTIVE_MATCHING = LineMatchConfig(blocks=(64, 64))


def reference_edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def prints_of(lines, blocks=LineMatchConfig.blocks):
    """Compute fingerprints from a matrix with one row of long-word hashes per line."""
    lengths = np.full(len(lines), lines.shape[1])
    return compute_fingerprints(lines.ravel().astype(np.uint32) | 1, lengths, blocks)


def replace_random_words(rng, lines, n_words):
    edited = lines.copy()
    positions = rng.random(lines.shape).argsort(axis=1)[:, :n_words]
    np.put_along_axis(
        edited, positions, rng.integers(1 << 32, size=positions.shape), axis=1
    )
    return edited


def reference_dedup(tokenized_lines):
    """Cluster distinct lines at 0.8 similarity by exact search and return the first of each cluster.

    Similar lines share a word trigram, or a bigram if the longer one has fewer than 15 words.
    """
    ngram_index = defaultdict(list)
    parents = list(range(len(tokenized_lines)))

    def find_root(n):
        return n if parents[n] == n else find_root(parents[n])

    for n, words in enumerate(tokenized_lines):
        widths = (2, 3) if len(words) < 15 else (3,)
        ngrams = {
            words[i : i + width]
            for width in widths
            for i in range(len(words) - width + 1)
        }
        for other in {other for ngram in ngrams for other in ngram_index[ngram]}:
            min_len, max_len = sorted((len(words), len(tokenized_lines[other])))
            if min_len / max_len >= 0.8 and edit_distance.is_similar(
                words, tokenized_lines[other], 0.8
            ):
                low, high = sorted((find_root(n), find_root(other)))
                parents[high] = low
        for ngram in ngrams:
            ngram_index[ngram].append(n)
    return {words for n, words in enumerate(tokenized_lines) if parents[n] == n}


def get_retained_doc_ids(spark, lines, matching=LineMatchConfig()):
    deduped_df = dedup_lines(
        make_corpus(spark, list(enumerate(map(" ".join, lines)))), matching
    )
    return {row["doc_id"] for row in records(deduped_df) if row["text"]}


def words_of(line):
    return tuple(re.findall(r"[^\W_]+", line.lower()))


@given(
    st.text("abc", max_size=30),
    st.text("abc", max_size=30),
    st.sampled_from([1, 4, 4096]),
)
def test_edit_distance_matches_reference_for_any_band_size(a, b, band_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edit_distance, "_BAND", band_size)
        assert edit_distance.edit_distance(a, b) == reference_edit_distance(a, b)


@pytest.mark.parametrize(
    ("matching", "replaced", "least", "most"),
    [
        (LineMatchConfig(), 10, 0.9, 1),
        (LineMatchConfig(), 5, 0.985, 1),
        (HIGH_RECALL_CONFIG, 10, 0.985, 1),
        (HIGH_RECALL_CONFIG, 50, 0, 0),
    ],
)
def test_candidate_rate_is_within_bounds(matching, replaced, least, most):
    rng, n_candidates = np.random.default_rng(3), 0
    lines = rng.integers(1 << 32, size=(3000, 50))
    edited = replace_random_words(rng, lines, replaced)
    fingerprints = (prints_of(batch, matching.blocks) for batch in (lines, edited))
    for pair in np.stack(list(fingerprints), axis=1):
        marker = CandidateMarker(2, np.not_equal)
        CandidateSearch(pair, np.array([50, 50]), matching.blocks, 0, 0.8).run(marker)
        n_candidates += not marker.labels.any()
    assert least <= n_candidates / len(lines) <= most


@pytest.mark.parametrize("crowded", [2, 40, 10_000])
def test_bucket_split_threshold_does_not_change_candidates(monkeypatch, crowded):
    rng, blocks = np.random.default_rng(4), (8, 16, 8)
    originals = rng.integers(1 << 32, size=(6, 30)).repeat(50, axis=0)
    fingerprints = prints_of(replace_random_words(rng, originals, 4), blocks)
    lengths = rng.integers(20, 30, 300)

    def are_candidates(a, b):
        distances = np.bitwise_count(fingerprints[a] ^ fingerprints[b])
        is_close = all(
            distances[-n:].sum() <= max_hamming_distance(8 * n, 0.8)
            for n in (16, len(distances))
        )
        has_similar_length = min(lengths[[a, b]]) / max(lengths[[a, b]]) >= 0.8
        return (
            is_close
            and has_similar_length
            and all(0 in part for part in np.split(distances, [8, 24]))
        )

    class PairRecorder:
        labels, pairs = np.arange(300), set()

        def offer(self, a, b):
            self.pairs.update(zip(np.minimum(a, b), np.maximum(a, b)))

    monkeypatch.setattr(pigeonhole, "CROWDED", crowded)
    CandidateSearch(fingerprints, lengths, blocks, 0, 0.8).run(PairRecorder())
    assert PairRecorder.pairs == {
        pair for pair in combinations(range(300), 2) if are_candidates(*pair)
    }
    assert len(PairRecorder.pairs) > 300


def test_large_bucket_finds_all_candidates_without_label_lookup_per_line_and_block():
    rng, n_lines = np.random.default_rng(13), 4000
    lines = rng.integers(1 << 32, size=(n_lines - 200, 30))
    fingerprints = prints_of(
        np.vstack([lines, replace_random_words(rng, lines[:200], 6)])
    )
    lengths = rng.integers(24, 32, n_lines)
    lookup_counts = []

    class CountingLabels(np.ndarray):
        def __getitem__(self, indices):
            return self.take(indices)

        def take(self, indices):
            lookup_counts.append(np.size(indices))
            return np.asarray(self)[indices]

    class PairRecorder:
        labels, pairs = np.arange(n_lines).view(CountingLabels), set()

        def offer(self, a, b):
            self.pairs.update(zip(np.minimum(a, b), np.maximum(a, b)))

    def iter_expected_pairs(b):
        suffixes = fingerprints.view(np.uint64)[:, -2:]
        is_close = np.bitwise_count(suffixes[:b] ^ suffixes[b]).sum(
            axis=1
        ) <= max_hamming_distance(128, 0.8)
        for a in np.flatnonzero(is_close):
            distances = np.bitwise_count(fingerprints[a] ^ fingerprints[b])
            has_similar_length = min(lengths[[a, b]]) / max(lengths[[a, b]]) >= 0.8
            blocks_match = all(0 in part for part in np.split(distances, [16, 40]))
            if (
                has_similar_length
                and blocks_match
                and distances.sum() <= max_hamming_distance(512, 0.8)
            ):
                yield a, b

    CandidateSearch(fingerprints, lengths, LineMatchConfig.blocks, 0, 0.8).run(
        PairRecorder()
    )
    assert PairRecorder.pairs == {
        pair for b in range(n_lines) for pair in iter_expected_pairs(b)
    }
    assert len(PairRecorder.pairs) > 150 and sum(lookup_counts) < 8 * n_lines


def test_words_are_not_shuffled_for_lines_without_candidates(spark, monkeypatch):
    rng = random.Random(14)
    texts = [" ".join(random_words(rng, 20)) for _ in range(500)]
    texts += [f"{text} more" for text in texts[:5]]
    lines_df = scratch_table(distinct_lines(make_corpus(spark, enumerate(texts))))
    original_join = type(lines_df).join
    id_join_row_counts = []

    def spy_join(df, other, on, *how):
        if isinstance(on, str) and on == "id":
            id_join_row_counts.append(df.count())
        return original_join(df, other, on, *how)

    monkeypatch.setattr(type(lines_df), "join", spy_join)
    edges = find_spanning_edges(lines_df, LineMatchConfig()).collect()
    assert {(a.doc_id, b.doc_id) for a, b in edges} == {(500 + n, n) for n in range(5)}
    assert 10 <= sum(id_join_row_counts) < 20


@given(
    *[st.lists(st.sampled_from([1, 3, 65, 67, 2**32 - 1]), min_size=1, max_size=12)] * 2
)
def test_low_bit_hash_collisions_do_not_affect_matching(a, b):
    union_find = LineUnionFind(
        np.array(a + b, np.uint32), np.array([len(a), len(b)]), 0.6
    )
    union_find.offer(np.array([0]), np.array([1]))
    max_len = max(len(a), len(b))
    assert (union_find.labels[1] == 0) == (
        (max_len - reference_edit_distance(a, b)) / max_len >= 0.6
    )


def test_edit_distance_checks_scale_linearly_with_cluster_size():
    def count_checks(n_lines):
        class CountingUnionFind(LineUnionFind):
            checked = 0

            def offer(self, a, b):
                self.checked += len(a)
                super().offer(a, b)

        rng = np.random.default_rng(5)
        original = rng.integers(1 << 32, size=(1, 20))
        lines = replace_random_words(rng, original.repeat(n_lines, axis=0), 2)
        union_find = CountingUnionFind(
            lines.ravel(), lengths := np.full(n_lines, 20), 0.8
        )
        CandidateSearch(prints_of(lines), lengths, LineMatchConfig.blocks, 0, 0.8).run(
            union_find
        )
        assert not union_find.labels.any()
        return union_find.checked

    assert count_checks(40_000) < 2.2 * count_checks(20_000) < 200_000


def test_edge_count_scales_linearly_with_cluster_size(spark):
    def count_edges(n_lines):
        rng = random.Random(11)
        words, texts = random_words(rng, 20), []
        for _ in range(n_lines):
            replacements = dict(zip(rng.sample(range(20), 2), random_words(rng, 2)))
            texts.append(
                " ".join(replacements.get(i, word) for i, word in enumerate(words))
            )
        lines_df = scratch_table(distinct_lines(make_corpus(spark, enumerate(texts))))
        return find_spanning_edges(lines_df, LineMatchConfig()).count()

    assert 2000 < count_edges(2000) < 2.3 * count_edges(1000)


def test_lines_of_any_length_are_removed_at_threshold_and_retained_below_it(spark):
    rng = random.Random(7)
    originals = []
    similar = []
    dissimilar = []
    for length in [*range(5, 42), 100, 333]:
        for edit_type in ("replaced", "deleted", "inserted"):
            words = random_words(rng, length)
            shortened = [word for i, word in enumerate(words) if i % 5 != 4]
            edited = [word + "0" * (i % 5 == 4) for i, word in enumerate(words)]
            originals.append(shortened if edit_type == "inserted" else words)
            similar.append(
                {"replaced": edited, "deleted": shortened, "inserted": words}[edit_type]
            )
            dissimilar.append(
                [word + "1" * (i <= length // 5) for i, word in enumerate(words)]
            )
    assert get_retained_doc_ids(
        spark, originals + dissimilar + similar, EXHAUSTIVE_MATCHING
    ) == set(range(len(originals + dissimilar)))


def test_finds_true_match_among_fingerprint_collisions(spark):
    rng = random.Random(8)
    prefix = random_words(rng, 4)
    suffix = random_words(rng, 16)
    lines = [prefix + rng.sample(suffix, 16) for _ in range(120)]
    # These lines all have the same fingerprints, but only one is similar to the line added below.
    lines.append(
        [word + "0" * (i in (4, 8, 12, 16)) for i, word in enumerate(lines[77])]
    )
    assert get_retained_doc_ids(spark, lines, EXHAUSTIVE_MATCHING) == set(range(120))


@pytest.mark.usefixtures("as_if_large")
def test_skewed_bucket_is_split_without_losing_pairs(spark):
    def collect_ids(group):
        yield pa.record_batch({"ids": [group["id"].to_pylist()]})

    df = spark.range(300).selectExpr(
        "id", "id AS member", "if(id < 200, 0, id DIV 2) AS bucket"
    )
    groups = collect_rows(
        compare_in_buckets(df, F.lit(1), 40, collect_ids, "ids array<long>")
    )
    compared_pairs = {
        pair for (ids,) in groups for pair in combinations(sorted(ids), 2)
    }
    assert compared_pairs == {
        *combinations(range(200), 2),
        *((n, n + 1) for n in range(200, 300, 2)),
    }
    assert max(len(ids) for (ids,) in groups) < 70


@pytest.mark.parametrize("matching", [LineMatchConfig(), LineMatchConfig(0.95, 12)])
def test_retains_one_line_per_connected_component(spark, matching):
    rng, lines = random.Random(5), ["Home | About"] * 100
    for _ in range(8):
        words = random_words(rng, 60)
        for _ in range(20):
            words[rng.randrange(60)] = random_words(rng, 1)[0]
            lines.append(" ".join(words))
        # Reordered words have the same fingerprints but fail the edit distance check.
        lines += [" ".join(sorted(words)), ", ".join(words).upper()]
    rng.shuffle(lines)
    tokenized_lines = list(map(words_of, lines))

    def is_match(a, b):
        max_len = max(len(tokenized_lines[a]), len(tokenized_lines[b]))
        return (
            max_len - reference_edit_distance(tokenized_lines[a], tokenized_lines[b])
        ) / max_len >= matching.min_similarity

    retained_indices = set(brute_force_components(len(lines), is_match))
    assert 17 <= len(retained_indices) < len(set(tokenized_lines)) / 2
    spans = [range(start, start + 4) for start in range(0, len(lines), 4)]
    docs = make_corpus(
        spark, [(n, "\n".join(lines[i] for i in span)) for n, span in enumerate(spans)]
    )
    retained_lines = [
        [lines[i] for i in span if i in retained_indices] for span in spans
    ]
    expected = [
        (n, "\n".join(doc_lines), 4, 4 - len(doc_lines))
        for n, doc_lines in enumerate(retained_lines)
    ]
    assert_rows_equal(dedup_lines(docs, matching), expected)


def test_handles_edge_case_rows(spark):
    long_line = " ".join(random_words(random.Random(6), 200_000))
    cases = [
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 0, 0)),
        (
            (3, "Été – “chaud”\r\n\n---\n\n---\nÉTÉ chaud!\n"),
            ("Été – “chaud”\r\n\n---\n\n---\n", 7, 1),
        ),
        ((None, "été chaud"), ("été chaud", 1, 0)),
        ((4, "twice\nété chaud"), ("twice", 2, 1)),
        ((4, "twice\nété chaud"), ("twice", 2, 1)),
        ((4, "été chaud\nsame id"), ("same id", 2, 1)),
        ((5, long_line), (long_line, 1, 0)),
        ((6, long_line + " more"), ("", 1, 1)),
        ((7, "again\n" * 60_000), ("again\n", 60_001, 59_999)),
    ]
    docs = add_conflicting_columns(
        make_corpus(spark, [row for row, _ in cases]), "n_lines", "wanted", "place"
    )
    deduped_rows = records(dedup_lines(docs))
    columns = "doc_id", "text", "n_lines", "n_lines_removed"
    expected = [(doc_id, *result) for (doc_id, _), result in cases]
    assert_rows_equal([tuple(map(row.get, columns)) for row in deduped_rows], expected)
    assert all(map(clashes_are_kept, deduped_rows))


def test_result_is_unchanged_when_corpus_exceeds_single_fingerprint_bucket_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(line_links, "_PRINTS_PER_LINE", 1)
    monkeypatch.setattr(line_links, "_PATHS_PER_SHUFFLE", 64)
    rng = random.Random(12)
    lines = [random_words(rng, 20) for _ in range(300)]
    lines += [["other", "words", *words[2:]] for words in lines]
    large_bucket_result, small_bucket_result = (
        get_retained_doc_ids(spark, lines, LineMatchConfig(0.8, size, (8, 8)))
        for size in (1000, 4)
    )
    assert (
        large_bucket_result == small_bucket_result
        and 300 <= len(small_bucket_result) < 360
    )


def test_handles_empty_corpus(spark):
    assert dedup_lines(make_corpus(spark, [])).collect() == []


def test_query_has_high_recall_and_no_false_positives_against_exact_search(spark):
    def count_tokenized_lines(docs):
        texts = (
            text for _, text in sorted(collect_rows(docs.select("doc_id", "text")))
        )
        lines = (line for text in texts for line in text.split("\n"))
        return Counter(filter(None, map(words_of, lines)))

    folder = get_data_folder("sf0.01")
    before = count_tokenized_lines(queries.read_table(spark, folder, "documents"))
    after = count_tokenized_lines(queries.deduplicated_lines(spark, folder))
    assert set(after.values()) == {1} and set(after) < set(before)
    assert len(after) > 0.95 * len(before)
    expected = reference_dedup(list(before))
    assert expected <= set(after)
    assert len(before) - len(after) >= 0.95 * (len(before) - len(expected)) > 100


@settings(max_examples=1000)
@given(
    st.text("abc", max_size=12),
    st.text("abc", max_size=12),
    st.sampled_from([0, 0.3, 0.5, 0.8, 1]),
    st.sampled_from([1, 64]),
)
def test_is_similar_fast_paths_match_edit_similarity(
    a, b, min_similarity, edit_threshold
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edit_distance, "_FEW_EDITS", edit_threshold)
        is_match = edit_distance.is_similar(a, b, min_similarity)
        assert is_match == (edit_distance.edit_similarity(a, b) >= min_similarity)


def test_fingerprints_match_simhash_of_word_features():
    rng = np.random.default_rng(6)
    lengths = np.array([1, 2, 3, 10, 30, 64, 65, 700])
    short_word_hashes = np.array([8, 8], np.uint32)
    lines = [
        (rng.integers(99, size=length, dtype=np.uint32) | 1, short_word_hashes)
        for length in lengths
    ]
    word_hashes = np.concatenate([part for line in lines for part in line])
    hashes, counts = pigeonhole.simhash_features(word_hashes, lengths + 2)
    assert (
        list(counts) == [3, 4, 5, 12, 30, 64, 65, 700]
        and len(set(hashes[-700:])) == 700
    )
    fingerprints = compute_fingerprints(word_hashes, lengths + 2, (8, 8)).view(np.int64)
    for column, factor in zip(fingerprints.T, mix64(np.array([1, 2], np.uint64)) | 1):
        assert list(column) == list(
            compute_majority_bits(hashes * factor ^ hashes * factor >> 32, counts)
        )
