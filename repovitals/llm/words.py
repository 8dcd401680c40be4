"""Vectorized splitting of text batches into lowercase words without punctuation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repovitals.llm import arrays

_SPACE = ord(" ")
# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


@dataclass(frozen=True)
class WordBuffer:
    """The words of a batch of texts in one buffer, each followed by a single space.

    Word ``w``, including its trailing space, is ``data[edges[w] : edges[w + 1]]``. Text ``t``
    contains the words from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def each_word(self) -> pa.StringArray:
        """Return all words, each with its trailing space."""
        return arrays.from_byte_buffer(self.data, self.edges)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, summed over its 8-byte chunks."""
        windows = arrays.sliding_uint64(self.data)
        starts = self.edges[:-1]
        lengths = np.diff(self.edges)

        def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return windows[positions] & arrays.LOW_BYTE_MASKS[np.minimum(remaining, 8)]

        sums = read_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offsets = arrays.concat_ranges(np.full(len(long_words), 8), n_extra_chunks, 8)
        chunks = read_chunks(
            starts[word_idx] + offsets, lengths[word_idx] - offsets
        ) + offsets.view(np.uint64)
        sums[long_words] += np.add.reduceat(
            arrays.mix64(chunks), arrays.sizes_to_offsets(n_extra_chunks)[:-1]
        )
        return arrays.mix64(sums)

    def each_text(self) -> pa.StringArray:
        """Return each text as one string of its words, each followed by a space."""
        return arrays.from_byte_buffer(self.data, self.edges[self.bounds])


def split_ascii_words(texts: pa.Array) -> WordBuffer:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters."""
    return _build_word_buffer(*_normalize_bytes(texts))


def split_unicode_words(texts: pa.Array) -> WordBuffer:
    """Like :func:`split_ascii_words`, but lowercase all scripts and split on Unicode punctuation too.

    This covers U+0080 to U+00BF and U+2000 to U+203F: special spaces, dashes, quotes and bullets.
    """
    data, offsets = _normalize_bytes(pc.utf8_lower(texts))
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    three_byte_starts = three_byte_starts[data[three_byte_starts + 1] == 0x80]
    data[two_byte_starts[:, None] + np.arange(2)] = _SPACE
    data[three_byte_starts[:, None] + np.arange(3)] = _SPACE
    return _build_word_buffer(data, offsets)


def _normalize_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    return (
        np.frombuffer(bytearray(data).translate(_NORMALIZATION_TABLE), np.uint8),
        offsets,
    )


def _build_word_buffer(data: np.ndarray, offsets: np.ndarray) -> WordBuffer:
    is_extra_space = data == _SPACE
    is_extra_space[1:] &= is_extra_space[:-1].copy()
    data = data[~is_extra_space]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    word_offsets = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
    return WordBuffer(data, word_offsets, np.searchsorted(word_offsets, offsets))
