"""Byte-level BPE: encode text to token ids with character offsets, and decode ids losslessly."""

from __future__ import annotations

import base64
import hashlib
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repovitals.llm import arrays
from repovitals.llm.columns import sanitized_text, with_struct_fields

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Byte-to-Unicode mapping of byte-level BPE: printable Latin-1 bytes map to themselves, and the
# rest map, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CODEPOINT = {
    byte: 256 + n
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

# Whether a character with this UTF-8 lead byte is guaranteed not to be whitespace.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)
_SLICE_BYTES = 2 << 20
_BYTES_PER_CALL = 1 << 15
_CACHE_BYTES = 2 << 20


class ByteBPE:
    """A byte-level BPE tokenizer for Arrow arrays, backed by the ``tokenizers`` library.

    Text is pre-tokenized with the GPT-2 pattern and merges are applied within each match. There
    are no special tokens: a marker such as ``<|endoftext|>`` is encoded as ordinary text.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @classmethod
    def from_ranks(cls, path: str | Path | None = None) -> ByteBPE:
        """Load a tiktoken rank file, which has a Base64 token and its rank on each line.

        Defaults to :data:`DEFAULT_RANKS` in the ``TOKENIZER_DIR`` directory. Only the calling
        process needs access to the file.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
        contents = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        ).read_bytes()
        entries = (line.split() for line in contents.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        vocabulary = {bytes_to_unicode(token): rank for token, rank in ranks.items()}
        pairs = filter(
            None,
            (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)),
        )
        merges = [
            (bytes_to_unicode(left), bytes_to_unicode(right)) for left, right in pairs
        ]
        tokenizer = tokenizers.Tokenizer(
            tokenizers.models.BPE(vocabulary, merges, ignore_merges=True)
        )
        tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False
        )
        return cls(tokenizer.to_str())

    @property
    def digest(self) -> str:
        """A hash of the tokenizer definition, for checking whether it produced stored token ids."""
        return hashlib.sha256(self._definition.encode()).hexdigest()

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        """The underlying tokenizer."""
        return tokenizers.Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        The GPT-2 pattern always starts a match at the last whitespace character before a word.
        Texts are split there and the words deduplicated, so each distinct word is tokenized once.
        """
        data, offsets = arrays.to_byte_buffer(texts)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[
            spaces[_IS_NON_SPACE_LEAD_BYTE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        boundaries = np.flatnonzero(is_boundary)

        words = arrays.from_byte_buffer(data, boundaries).dictionary_encode()
        ids = self._ids_of_words(words.dictionary)
        starts = arrays.list_offsets(ids)
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(starts)[word_indices]
        tokens = ids.flatten().to_numpy()[
            arrays.concat_ranges(starts[word_indices], token_counts)
        ]
        return arrays.to_list_array(
            tokens,
            arrays.sizes_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)],
        )

    def spans(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the character span ``[start, end)`` of each token in the flattened ``ids``.

        A character split across several tokens is included in the span of each.
        """
        data, offsets = arrays.to_byte_buffer(texts)
        char_counts = arrays.sizes_to_offsets(data & 0xC0 != 0x80)
        token_offsets = arrays.sizes_to_offsets(
            self._token_sizes[ids.flatten().to_numpy()]
        )
        text_starts = np.repeat(
            char_counts[offsets[:-1]], np.diff(arrays.list_offsets(ids))
        )
        return (
            char_counts[token_offsets[:-1] + 1] - 1 - text_starts,
            char_counts[token_offsets[1:]] - text_starts,
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes. Null or unknown ids give U+FFFD; null lists give ``b""``."""
        unknown_id = len(self._token_bytes) - 1
        tokens = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = np.where((tokens < 0) | (tokens > unknown_id), unknown_id, tokens)
        data, offsets = arrays.to_byte_buffer(self._token_bytes.take(tokens))
        return arrays.from_byte_buffer(
            data, offsets[arrays.list_offsets(ids)], pa.binary()
        )

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        """A lookup table from token id to raw bytes, with a final entry for unknown ids."""
        vocabulary = self.library.get_vocab()
        table = ["�".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            table[token_id] = token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        return pa.array(table, pa.binary())

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return pc.binary_length(self._token_bytes).to_numpy()

    def _ids_of_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode distinct words, caching the results until the task's cache is full."""
        cache_matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[cache_matches[cache_matches >= 0]] = np.flatnonzero(cache_matches >= 0)
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(cache_matches) + np.arange(len(new_words))

        ids = pa.concat_arrays([self._known_ids, self._merge(new_words)])
        if self._known_words.nbytes < _CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(indices)

    def _merge(self, words: pa.StringArray) -> pa.ListArray:
        flat_ids = []
        for batch in arrays.iter_slices(words, _BYTES_PER_CALL):
            flat_ids += self.library.encode(batch.to_pylist(), is_pretokenized=True).ids
        ids = np.array(flat_ids, np.int32)
        token_offsets = arrays.sizes_to_offsets(self._token_sizes[ids])
        return arrays.to_list_array(
            ids, np.searchsorted(token_offsets, arrays.to_byte_buffer(words)[1])
        )


def encode(
    docs: DataFrame, tokenizer: ByteBPE, offsets: bool = False, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full text into a ``token_ids`` column, without a shuffle.

    With ``offsets``, also add ``token_spans``: each token's character span ``[start, end)``. With
    ``round_trip``, also add ``decoded``: the ids decoded back to bytes, for validation. Null and
    empty texts have no tokens, and duplicate rows get the same result.
    """
    fields = ["token_ids: array<int>"]
    fields += ["token_spans: array<struct<start: int, end: int>>"] * offsets
    fields += ["decoded: binary"] * round_trip

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        result = {"token_ids": ids}
        if offsets:
            starts, ends = tokenizer.spans(texts, ids)
            spans = arrays.records(
                start=starts.astype(np.int32), end=ends.astype(np.int32)
            )
            result["token_spans"] = arrays.to_list_array(
                spans, arrays.list_offsets(ids)
            )
        if round_trip:
            result["decoded"] = tokenizer.decode(ids)
        return arrays.records(**result)

    return_type = f"struct<{', '.join(fields)}>"
    return with_struct_fields(
        docs,
        arrays.apply_arrow_udf(
            encode_slice, sanitized_text(), return_type, _SLICE_BYTES
        ),
    )


def decode(df: DataFrame, tokenizer: ByteBPE) -> DataFrame:
    """Decode ``token_ids``, adding the exact bytes as ``decoded`` and the string as ``text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    If a list starts or ends mid-character, ``decoded`` keeps the partial bytes and ``text`` shows
    U+FFFD. A null list decodes to an empty value, and a null or unknown id to U+FFFD.
    """
    decoded = arrays.apply_arrow_udf(tokenizer.decode, F.col("token_ids"), "binary")
    return df.withColumn("decoded", decoded).withColumn(
        "text", sanitized_text("decoded")
    )


def bytes_to_unicode(token: bytes) -> str:
    """Map each byte to the printable character that represents it in byte-level vocabularies."""
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _find_last_merge(
    token: bytes, ranks: dict[bytes, int]
) -> tuple[bytes, bytes] | None:
    """Return the final pair that lowest-rank-first merging joins into a token, or None if none."""
    parts = [token[i : i + 1] for i in range(len(token))]
    no_rank = float("inf")
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, no_rank) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) == no_rank:
            return None
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None
