"""String and numeric column expressions that behave the same with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_occurrences(text: Column | str, substring: str) -> Column:
    """Count the non-overlapping occurrences of ``substring``; null for null text."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("bigint")


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as in IEEE 754: x / 0 is infinite and 0 / 0 is NaN. A null operand gives null."""
    return F.when(denominator == 0, numerator * math.inf).otherwise(
        F.try_divide(numerator, denominator)
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)
