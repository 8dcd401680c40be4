"""Vectorized fast path for splitting the most common pieces of text into words.

A plain piece is a run of letters plus optional ASCII punctuation, such as ``Déjà,``. A
tokenizer that lowercases text and separates letters from punctuation splits it into at most two
words, so its normaliser and pre-tokenizer do not need to be called for each piece.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repovitals.llm import arrays

# Latin-1 and basic Cyrillic letters. Any sequence of them is in NFC, and each has one lowercase form.
LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x100), *range(0x400, 0x460)])))
PUNCTUATION = string.punctuation

# The tokenizer pipeline this fast path is valid for, as serialized by the ``tokenizers`` library.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LETTER = f"[{LETTERS}]"
_SIGN = f"[{re.escape(PUNCTUATION)}]"


def supports_tokenizer(tokenizer_config: dict) -> bool:
    """Return whether the pipeline is supported and no added token can occur in a plain piece."""
    added_tokens = (token["content"] for token in tokenizer_config["added_tokens"])
    return (
        tokenizer_config["normalizer"]
        == {"type": "Sequence", "normalizers": _NORMALISERS}
        and tokenizer_config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and not any(
            re.fullmatch(f"{_LETTER}*{_SIGN}*", token) for token in added_tokens
        )
    )


def plain_piece_mask(pieces: pa.StringArray) -> np.ndarray:
    """Return a boolean mask of the pieces that :func:`split_plain_pieces` can split."""
    return pc.match_substring_regex(pieces, f"^{_LETTER}+{_SIGN}*$").to_numpy(
        zero_copy_only=False
    )


def split_plain_pieces(pieces: pa.StringArray) -> pa.ListArray:
    """Split each plain piece into its lowercased letters and its trailing punctuation, if any."""
    lowercased = pc.utf8_lower(pieces)
    data, offsets = arrays.to_byte_buffer(lowercased)
    letter_bytes = pc.binary_length(pc.ascii_rtrim(lowercased, PUNCTUATION)).to_numpy()
    word_offsets = arrays.distinct(
        np.concatenate([offsets, offsets[:-1] + letter_bytes])
    )
    return arrays.to_list_array(
        arrays.from_byte_buffer(data, word_offsets), word_offsets.searchsorted(offsets)
    )
