"""BPE with end-of-word markers: encode texts with a pair occurrence index, and decode token ids.

Each task splits its partition on whitespace and deduplicates the resulting pieces. The tokenizer's
normalizer and pre-tokenizer split the pieces into words, unless :mod:`~repovitals.llm.plain_pieces`
can do it in bulk. :mod:`~repovitals.llm.pair_index` applies the BPE merges to all words at once,
and each document's token ids are gathered from the per-word results.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repovitals.llm import arrays, plain_pieces
from repovitals.llm.bpe import bytes_to_unicode
from repovitals.llm.columns import sanitized_text, with_struct_fields
from repovitals.llm.pair_index import MergeTable, PairIndex

DEFAULT_VOCABULARY = "word_bpe_49k.json"
INDEX_BYTES = 16 << 20


class WordBPE:
    """A byte-level BPE tokenizer that drops whitespace and marks the last symbol of each word.

    Token ids match the output of the ``tokenizers`` library for the same definition without
    padding, truncation or a template. An added token that appears literally in a text maps to its id.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = "dropout", "continuing_subword_prefix", "ignore_merges"
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"the model must be BPE without any of {unsupported_options}"
            )
        if any(token["normalized"] or token["single_word"] for token in added_tokens):
            raise ValueError("added tokens must be matched as they are written")
        self._ids = model["vocab"]
        self._pairs = model["merges"]
        self._suffix = model["end_of_word_suffix"] or ""
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        without_model = {
            **config,
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = tokenizers.Tokenizer.from_str(json.dumps(without_model))
        self._normalise = (
            preprocessor.normalizer.normalize_str if config["normalizer"] else str
        )
        self._splitter = preprocessor.pre_tokenizer
        probe = (
            self._splitter.pre_tokenize_str("a \t\n\v\f\rж")
            if config["pre_tokenizer"]
            else []
        )
        if probe != [("a", (0, 1)), ("Ð¶", (7, 8))]:
            raise ValueError(
                "the pre-tokenizer must drop white space and map words to bytes"
            )
        self._splits_in_bulk = plain_pieces.supports_tokenizer(config)

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> WordBPE:
        """Load a ``tokenizers`` JSON file. Only the calling process needs access to it.

        Defaults to :data:`DEFAULT_VOCABULARY` in the ``TOKENIZER_DIR`` directory.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield each text's token ids in small, ordered batches, using one shared pair index."""
        pieces = pc.ascii_split_whitespace(texts.cast(pa.string()))
        offsets = arrays.list_offsets(pieces)
        pieces = pieces.flatten().dictionary_encode()
        ids = self._ids_of_pieces(pieces.dictionary)
        for batch in arrays.iter_slices(
            arrays.to_list_array(pieces.indices, offsets), arrays.SLICE_SIZE // 4
        ):
            yield _gather_and_concat(ids, batch)

    def decode(self, ids: pa.ListArray, readable: bool = False) -> pa.StringArray:
        """Decode each list of ids to its vocabulary tokens, joined by spaces.

        If ``readable``, map the tokens back to bytes and put spaces only between words.
        Null and unknown ids are skipped, and a null list decodes to an empty string.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        valid_offsets = arrays.sizes_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        tokens = arrays.to_list_array(
            tokens.drop_null(), valid_offsets[arrays.list_offsets(ids)]
        )
        if not readable:
            return pc.binary_join(tokens, " ")
        texts = map(tokenizers.decoders.ByteLevel().decode, tokens.to_pylist())
        spaced_texts = (
            text.replace(self._suffix or " ", " ").removesuffix(" ") for text in texts
        )
        return pa.array(spaced_texts, pa.string())

    @cached_property
    def _spellings(self) -> pa.StringArray:
        id_to_token = {
            token_id: token for token, token_id in (self._ids | self._added).items()
        }
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.string())

    @cached_property
    def _merges(self) -> MergeTable:
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in self._pairs
        )
        return MergeTable(
            [(self._ids[a], self._ids[b], self._ids[a + b]) for a, b in pairs]
        )

    @cached_property
    def _symbols(self) -> np.ndarray:
        """Lookup table from each byte to its within-word and end-of-word token ids."""
        chars = bytes_to_unicode(bytes(range(256)))
        return np.array(
            [(self._ids[c], self._ids[c + self._suffix]) for c in chars], np.int32
        )

    def _words_of(self, piece: str) -> list[str]:
        """Split a piece into normalized words. Added tokens are marked with a leading space."""
        if not self._added_pattern.search(piece):
            text = self._normalise(piece)
            return [
                text[start:stop]
                for _, (start, stop) in self._splitter.pre_tokenize_str(text)
            ]
        parts = self._added_pattern.split(piece)
        word_lists = (
            [f" {part}"] if part in self._added else self._words_of(part)
            for part in parts
        )
        return [word for words in word_lists for word in words]

    def _words_of_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        is_plain = plain_pieces.plain_piece_mask(pieces) & self._splits_in_bulk
        plain_words = plain_pieces.split_plain_pieces(pieces.filter(is_plain))
        fallback_batches = arrays.iter_slices(
            pieces.filter(~is_plain), arrays.SLICE_SIZE // 4
        )
        fallback_words = (
            pa.array(map(self._words_of, batch.to_pylist()), plain_words.type)
            for batch in fallback_batches
        )
        indices = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )
        return pa.concat_arrays([plain_words, *fallback_words]).take(indices)

    def _ids_of_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        words = self._words_of_pieces(pieces)
        added_tokens = pa.array([f" {token}" for token in self._added], pa.string())
        dict_encoded = pa.concat_arrays(
            [added_tokens, words.flatten()]
        ).dictionary_encode()
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        ids = pa.concat_arrays(
            [added_ids, self._merged(dict_encoded.dictionary[len(added_tokens) :])]
        )
        word_indices = dict_encoded.indices[len(added_tokens) :]
        return _gather_and_concat(
            ids, arrays.to_list_array(word_indices, arrays.list_offsets(words))
        )

    def _merged(self, words: pa.StringArray) -> pa.ListArray:
        data, offsets = arrays.to_byte_buffer(words)
        symbols = self._symbols[:, 0][data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._symbols[data[last_positions], 1]
        return arrays.to_list_array(
            *PairIndex(symbols, np.diff(offsets), self._merges).merge_all()
        )


def encode(
    docs: DataFrame,
    tokenizer: WordBPE,
    packed: bool = False,
    round_trip: bool = False,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Tokenize each full text and add ``token_ids`` and ``n_tokens``, without a shuffle.

    With ``packed``, ids are stored as binary, four little-endian bytes each, as in training shards.
    With ``round_trip``, also add ``decoded``, the result of :func:`decode` on those ids. Each pair
    index covers up to ``index_bytes`` of a partition; this bounds memory without affecting results.
    Null, empty and blank texts have no tokens, and duplicate rows get the same result.
    """
    fields = [
        "token_ids: binary" if packed else "token_ids: array<int>",
        "n_tokens: long",
    ]
    fields += ["decoded: string"] * round_trip

    def to_struct_array(ids: pa.ListArray) -> pa.StructArray:
        offsets = arrays.list_offsets(ids)
        result = {"token_ids": ids, "n_tokens": np.diff(offsets)}
        if packed:
            data = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
            result["token_ids"] = arrays.from_byte_buffer(
                data, 4 * offsets, pa.binary()
            )
        if round_trip:
            result["decoded"] = tokenizer.decode(ids)
        return arrays.records(**result)

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _rebatch_by_bytes(batches, index_bytes):
            yield from map(to_struct_array, tokenizer.encode(texts))

    encode_udf = F.arrow_udf(
        encode_partition, f"struct<{', '.join(fields)}>"
    ).asNondeterministic()
    return with_struct_fields(docs, encode_udf(sanitized_text()))


def decode(df: DataFrame, tokenizer: WordBPE, readable: bool = False) -> DataFrame:
    """Add ``decoded`` from ``token_ids`` arrays of any length; see :meth:`WordBPE.decode`.

    Encoding loses case and spacing, so even the readable form is not the original text.
    """
    decoded = arrays.apply_arrow_udf(
        lambda ids: tokenizer.decode(ids, readable), F.col("token_ids"), "string"
    )
    return df.withColumn("decoded", decoded)


def _rebatch_by_bytes(
    batches: Iterator[pa.Array], target_bytes: int
) -> Iterator[pa.Array]:
    """Regroup a partition's texts into batches of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for texts in arrays.iter_slices(batch, min(target_bytes, arrays.SLICE_SIZE)):
            buffer.append(texts)
            buffered_bytes += texts.nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_arrays(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _gather_and_concat(values: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each list in ``indices``, concatenate the lists at those positions in ``values``."""
    gathered = values.take(indices.flatten())
    return arrays.to_list_array(
        gathered.flatten(), arrays.list_offsets(gathered)[arrays.list_offsets(indices)]
    )
