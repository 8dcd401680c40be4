"""Bucketed Parquet tables that can be joined on the bucket key without a shuffle."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repovitals.session import get_int_setting, get_shuffle_partitions
from repovitals.sources import files

BUCKETS_SETTING = "spark.repovitals.buckets"
BYTES_PER_BUCKET = 16 << 20


class BucketSpec(NamedTuple):
    """A layout of ``count`` bucket files, hash-partitioned and sorted by ``key``.

    Spark only supports bucketing through its catalog. The directory is registered as an external
    table just for the call, so no catalog entry remains and any later session can read the data.
    """

    key: str
    count: int

    @classmethod
    def in_session(
        cls, spark: SparkSession, key: str, input_bytes: int
    ) -> BucketSpec | None:
        """Return a spec with one bucket per shuffle partition, or fewer for small inputs.

        :data:`BUCKETS_SETTING` overrides the count. Set it to 0 to disable bucketing when the
        session is not allowed to create tables.
        """
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        count = min(
            get_shuffle_partitions(spark),
            max_buckets,
            math.ceil(input_bytes / BYTES_PER_BUCKET) or 1,
        )
        count = get_int_setting(spark, BUCKETS_SETTING, count, least=0)
        return cls(key, count) if count else None

    def write(self, rows: DataFrame, path: str) -> None:
        """Write to a new directory. Rows that were just grouped by the key are not reshuffled."""
        spark = rows.sparkSession
        writer = rows.repartition(self.count, self.key).write
        writer = writer.bucketBy(self.count, self.key).sortBy(self.key)
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(spark, path)
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the output of :meth:`write` as a bucketed table."""
        location = (
            files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.count} BUCKETS
                LOCATION '{location}'"""
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit. Its files are preserved."""
    table_name = f"repovitals_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
