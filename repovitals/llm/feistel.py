"""A keyed permutation of mixed-radix digit sequences, implemented as a Spark expression."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from repovitals.functions.arrays import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network that splits its input into even and odd positions.

    Each round hashes the key and one half with SHA-256 and adds the result to the other half,
    digit by digit. Set ``reverse`` to decrypt. This is not a certified FF1 cipher.
    """

    key: str = field(repr=False)
    reverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Encrypt or decrypt an array with ``0 <= digit < radix``. The mapping varies by tweak."""
        rounds = range(ROUNDS)[::-1] if self.reverse else range(ROUNDS)
        round_order = F.sequence(F.lit(rounds[0]), F.lit(rounds[-1]))
        initial_state = digits.cast("array<long>")

        def apply_rounds(bound_radices: Column) -> Column:
            return F.aggregate(
                round_order,
                initial_state,
                lambda state, round_no: self._round(
                    bound_radices, tweak, state, round_no
                ),
            )

        return let(radices.cast("array<long>"), apply_rounds)

    def _round(
        self, radices: Column, tweak: Column, state: Column, round_no: Column
    ) -> Column:
        def is_target_half(idx: Column) -> Column:
            return idx % 2 == round_no % 2

        def shift_digit(round_hash: Column, digit: Column, idx: Column) -> Column:
            radix = F.get(radices, idx)
            shift = F.pmod(F.xxhash64(round_hash, idx), radix) * (
                -1 if self.reverse else 1
            )
            return F.when(is_target_half(idx), F.pmod(digit + shift, radix)).otherwise(
                digit
            )

        key_digest = F.lit(hashlib.sha256(self.key.encode()).hexdigest())
        source_half = F.filter(state, lambda _, idx: ~is_target_half(idx))
        round_input = F.concat(F.array(round_no), radices, source_half).cast(
            "array<string>"
        )
        round_hash = F.sha2(
            F.concat_ws(" ", key_digest, tweak, round_input, key_digest), 256
        )
        return let(
            round_hash,
            lambda bound_hash: F.transform(state, partial(shift_digit, bound_hash)),
        )
