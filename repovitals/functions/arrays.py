"""Column expressions that operate on an array within a single row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Without this binding, Spark re-evaluates an expression at every use inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending to an array would be quadratic."""

    def add_shifted(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        strides = F.transform(levels, lambda level: F.pow(2, level).cast("int"))
        return F.aggregate(strides, values, add_shifted)

    return let(numbers, scan)
