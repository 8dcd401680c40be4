"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from repovitals.llm.bpe import DEFAULT_RANKS, ByteBPE

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def tokenizer():
    return ByteBPE.from_ranks()


@pytest.fixture(scope="session")
def encoding():
    """Build a reference tiktoken encoding from the same merge ranks as ``tokenizer``."""
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
