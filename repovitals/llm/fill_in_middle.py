"""Fill-in-the-middle (FIM) transform for training causal models to infill (Bavarian et al., 2022).

Each text is split at two random unit boundaries into prefix, middle and suffix, and the middle is
moved to the end. Random values come from a hash of the seed and document ID, so splits are
deterministic across runs, tasks and retries. :mod:`~repovitals.llm.swar` counts the units and
locates the two split points.

===== ============================================
Form  Output
===== ============================================
psm   ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
spm   ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
plain the original text, unchanged
===== ============================================
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, permutations, product
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.llm import arrays, swar
from repovitals.llm.columns import sanitized_text, with_struct_fields

# For each unit type, a function that masks the last byte of every unit. End of text also ends one.
UNIT_BOUNDARY_MATCHERS = {
    "line": lambda words: swar.byte_equality_mask(words, ord("\n")),
    "word": lambda words: swar.byte_equality_mask(words, ord("\n"))
    | swar.byte_equality_mask(words, ord(" ")),
    "character": swar.character_ends,
}
FIM_FORMATS = ("plain", "psm", "spm")

_PLAIN, _PSM, _SPM = range(3)
# Output order of the prefix (0), middle (1) and suffix (2) for each format.
_SEGMENT_ORDERS = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])
_RESULT_SCHEMA = """struct<n_units: long, form: string, prefix_chars: long, middle_chars: long,
    output: string>"""


@dataclass(frozen=True)
class InfillingConfig:
    """Split unit, sampling rates and sentinel tokens for the FIM transform.

    ``percent`` of the documents are transformed, and ``spm_percent`` of those use the SPM format.
    ``sentinels`` mark the start of the prefix, middle and suffix. A sentinel must not contain or
    overlap another, or overlap itself, because that would make the output ambiguous to parse.
    """

    unit: str = "line"
    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in UNIT_BOUNDARY_MATCHERS:
            raise ValueError(
                f"unit must be one of {list(UNIT_BOUNDARY_MATCHERS)}, not {self.unit!r}"
            )
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must be from 0 to 100")
        has_nesting = any(a in b for a, b in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        has_overlap = any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        )
        if len(self.sentinels) != 3 or has_nesting or has_overlap:
            raise ValueError(
                f"sentinels must be three that cannot overlap, not {self.sentinels}"
            )


def fill_in_middle(
    docs: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to each full text, adding ``output`` and its format ``form``. Needs no shuffle.

    Also adds ``n_units`` and the code point counts ``prefix_chars`` and ``middle_chars``; the last
    two are null in the plain format. Null and empty texts use the plain format with an empty
    output. Texts containing a sentinel also stay plain. Rows with the same ID and text get the
    same result, and a null ID is hashed as an empty string.
    """
    text = sanitized_text()
    first_split_rand, second_split_rand, fim_rand, spm_rand = _seeded_random_values(
        infilling.seed
    )
    is_ineligible = reduce(or_, map(text.contains, infilling.sentinels), text == "")
    fim_format = (
        F.when(is_ineligible | (fim_rand % 100 >= infilling.percent), _PLAIN)
        .when(spm_rand % 100 < infilling.spm_percent, _SPM)
        .otherwise(_PSM)
    )
    fields = {
        "text": text,
        "form": fim_format,
        "first": first_split_rand,
        "second": second_split_rand,
    }
    udf_input = F.struct(*(column.alias(name) for name, column in fields.items()))
    return with_struct_fields(
        docs,
        arrays.apply_arrow_udf(
            partial(_apply_fim, infilling), udf_input, _RESULT_SCHEMA
        ),
    )


def restore_original_text(
    rows: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Reconstruct the original text from ``output`` and ``form``, and add it as ``restored``.

    The result is null if either is null, the format is unknown, or a required sentinel is missing.
    """
    output = F.col("output")
    sentinels = infilling.sentinels

    def reassemble_text(segment_order: np.ndarray) -> Column:
        segments = [F.substring_index(output, sentinel, -1) for sentinel in sentinels]
        for idx, next_idx in pairwise(segment_order):
            segments[idx] = F.substring_index(segments[idx], sentinels[next_idx], 1)
        return F.concat(*segments)

    has_all_sentinels = reduce(and_, map(output.contains, sentinels))
    restored = F.when(F.col("form") == FIM_FORMATS[_PLAIN], output)
    for fim_format in (_PSM, _SPM):
        restored = restored.when(
            (F.col("form") == FIM_FORMATS[fim_format]) & has_all_sentinels,
            reassemble_text(_SEGMENT_ORDERS[fim_format]),
        )
    return rows.withColumn("restored", restored)


def _seeded_random_values(seed: int) -> list[Column]:
    """Derive four unsigned 32-bit integers from the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]


def _apply_fim(infilling: InfillingConfig, rows: pa.StructArray) -> pa.StructArray:
    texts, *numeric_cols = rows.flatten()
    formats, *random_values = (column.to_numpy() for column in numeric_cols)
    data, offsets = arrays.to_byte_buffer(texts)
    words = swar.to_uint64_words(data)
    starts = offsets[:-1]
    ends = offsets[1:]

    unit_end_mask = swar.set_mask_positions(
        UNIT_BOUNDARY_MATCHERS[infilling.unit](words), ends[ends > starts] - 1
    )
    unit_index = swar.RankIndex(unit_end_mask)
    unit_offsets = unit_index.rank(offsets)
    n_units = np.diff(unit_offsets)
    split_units = np.sort(np.array(random_values) % (n_units + 1), axis=0)
    segment_starts = np.tile(starts, (3, 1))
    segment_starts[1:][split_units > 0] = (
        unit_index.select((unit_offsets[:-1] + split_units)[split_units > 0]) + 1
    )

    char_index = swar.RankIndex(swar.character_ends(words))
    prefix_chars, middle_chars = np.diff(char_index.rank(segment_starts), axis=0)
    segments = arrays.from_byte_buffer(data, np.append(segment_starts.T, len(data)))
    return arrays.records(
        n_units=n_units,
        form=pa.array(FIM_FORMATS).take(formats),
        prefix_chars=pa.array(prefix_chars, mask=formats == _PLAIN),
        middle_chars=pa.array(middle_chars, mask=formats == _PLAIN),
        output=_join_segments(segments, formats, infilling.sentinels),
    )


def _join_segments(
    segments: pa.Array, formats: np.ndarray, sentinels: tuple[str, ...]
) -> pa.Array:
    """Concatenate each text's three segments in format order, each preceded by its sentinel."""
    string_pool = pa.concat_arrays([pa.array([*sentinels, ""]), segments])
    segment_orders = _SEGMENT_ORDERS[formats]
    sentinel_idx = np.where(formats[:, None] == _PLAIN, len(sentinels), segment_orders)
    segment_idx = (
        len(sentinels) + 1 + 3 * np.arange(len(formats))[:, None] + segment_orders
    )
    data, offsets = arrays.to_byte_buffer(
        string_pool.take(np.stack([sentinel_idx, segment_idx], axis=2).ravel())
    )
    return arrays.from_byte_buffer(data, offsets[::6])
