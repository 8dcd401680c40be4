"""Helpers for adding, filling and reshaping columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType


def map_column(
    df: DataFrame,
    input_col: str,
    output_col: str,
    rule: Callable[[Any], Any],
    return_type: DataType | str,
    vectorised: bool = False,
) -> DataFrame:
    """Add or replace ``output_col`` by applying ``rule`` as a UDF to each value of ``input_col``.

    If ``vectorised`` is set, ``rule`` is called once per Arrow batch instead. It receives a pandas
    Series and must return one result per value, in the same order; missing results become null.

    Nulls are propagated and never passed to ``rule``. If a built-in expression can do the same
    job, ``withColumn`` is faster.
    """
    if vectorised:
        return df.withColumn(
            output_col, _make_vectorised_udf(rule, return_type)(input_col)
        )
    null_safe_udf = F.udf(
        lambda value: None if value is None else rule(value), return_type, useArrow=True
    )
    return df.withColumn(output_col, null_safe_udf(input_col))


def fill_nulls_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null with 0 in the given columns. Unlike ``fillna``, this leaves NaN unchanged."""
    return df.withColumns({name: F.expr(f"coalesce(`{name}`, 0)") for name in columns})


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with its ``value`` cast to double."""
    numeric_df = df.selectExpr(
        *id_cols, *(f"double(`{name}`) AS `{name}`" for name in features)
    )
    return numeric_df.unpivot(list(id_cols), None, "feature", "value")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow makes it a local relation of known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _make_vectorised_udf(
    rule: Callable[[pd.Series], Any], return_type: DataType | str
) -> Callable[[str], Column]:
    """Build a ``pandas_udf``-style UDF that skips nulls, which would make pandas round integers."""
    return_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(return_type)

    def apply(values: pa.Array) -> pa.Array:
        non_null = values.drop_null()
        results = rule(non_null.to_pandas()) if len(non_null) else []
        if len(results) != len(non_null):
            raise ValueError(
                f"the rule gave {len(results)} results for {len(non_null)} values"
            )
        null_mask = values.is_null().to_numpy(zero_copy_only=False)
        indices = pa.array(np.cumsum(~null_mask) - 1, mask=null_mask)
        return pa.array(results, arrow_type, from_pandas=True).take(indices)

    return F.arrow_udf(apply, return_type)
