"""A Parquet table that applies numbered batches of upserts exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repovitals.sources import files
from repovitals.sources.storage import store

NUM_BUCKETS = 8


class KeyedTable:
    """A merge-on-read table with one row per key. Only one writer at a time is supported.

    Each batch writes only its own rows as a new numbered part, and is committed by updating a
    small manifest. An interrupted batch is therefore never visible, and a replayed one is ignored.
    Reads merge a key's rows across parts using the aggregates in ``merge``, or by default keep
    the latest row.

    Parts are hash-partitioned into ``buckets`` on the first key column; the first batch fixes the
    bucket count. Key lookups can prune buckets, and each bucket is compacted independently once
    it has ``max_parts`` parts. Choose the bucket count so that each holds a few gigabytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        merge: Sequence[Column] | None = None,
        max_parts: int = 16,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.merge = merge
        self.max_parts = max_parts
        self._new_buckets = buckets
        self._manifest_path = f"{folder}/_manifest.json"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(
            first <= batch_id <= last for first, last in self._manifest()["batches"]
        )

    def is_new(self) -> bool:
        """Return whether no batch has been committed yet."""
        return not self._manifest()["batches"]

    def apply(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch with at most one row per key, unless already committed; return its rows."""
        if self.has(batch_id):
            return df
        manifest = self._manifest()
        buckets_to_compact = [
            n
            for n, parts in enumerate(manifest["parts"])
            if len(parts) >= self.max_parts
        ]
        if buckets_to_compact:
            for bucket in buckets_to_compact:
                manifest["parts"][bucket] = []
            self._add_part(manifest, self.read(buckets=buckets_to_compact))
        stored_df = self._add_part(manifest, df)
        manifest["schema"] = df.schema.jsonValue()
        manifest["batches"] = _add_to_ranges(manifest["batches"], batch_id)
        files.write_json(self.spark, self._manifest_path, manifest)
        return stored_df

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the sorted IDs of the buckets that the first key column of ``df`` hashes to."""
        buckets_df = df.select(self._bucket(self._manifest())).distinct()
        return sorted(bucket for (bucket,) in buckets_df.collect())

    def read(
        self,
        only: Callable[[DataFrame], DataFrame] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current rows of some or all buckets. ``only`` filters by key before merging."""
        manifest = self._manifest()
        if not manifest["batches"]:
            raise FileNotFoundError(f"no batch has been applied to {self.folder}")
        schema = StructType.fromJson(manifest["schema"])
        parts = manifest["parts"]
        buckets = range(len(parts)) if buckets is None else buckets
        paths = [
            f"{self.folder}/part={n}/bucket={b}" for b in buckets for n in parts[b]
        ]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        if only is not None:
            df = only(df)
        if any(len(parts[bucket]) > 1 for bucket in buckets):
            value_cols = [name for name in schema.names if name not in self.keys]
            latest_aggs = (
                F.expr(f"max_by(`{name}`, part) AS `{name}`") for name in value_cols
            )
            df = df.groupBy(self.keys).agg(*(self.merge or latest_aggs))
        return df.select(schema.names)

    def superseded(self) -> list[str]:
        """List directories replaced by compaction. They can be deleted once no reader uses them."""
        manifest = self._manifest()
        part_dirs = (
            name for name in files.list_dir(self.spark, self.folder) if "=" in name
        )
        part_ids = (int(name.partition("=")[2]) for name in part_dirs)
        return [
            f"{self.folder}/part={part_id}/bucket={bucket}"
            for part_id in part_ids
            for bucket in self._buckets_in(part_id)
            if part_id < manifest["next_part"]
            and part_id not in manifest["parts"][bucket]
        ]

    def _add_part(self, manifest: dict[str, Any], df: DataFrame) -> DataFrame:
        part_id = manifest["next_part"]
        bucketed_df = df.withColumn("bucket", self._bucket(manifest)).hint(
            "rebalance", "bucket"
        )
        stored_df = store(bucketed_df, self.folder, f"part={part_id}", ["bucket"])
        for bucket in self._buckets_in(part_id):
            manifest["parts"][bucket].append(part_id)
        manifest["next_part"] += 1
        return stored_df.drop("bucket")

    def _bucket(self, manifest: dict[str, Any]) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), len(manifest["parts"])).cast("int")

    def _buckets_in(self, part_id: int) -> list[int]:
        names = files.list_dir(self.spark, f"{self.folder}/part={part_id}")
        return [
            int(name.partition("=")[2]) for name in names if name.startswith("bucket=")
        ]

    def _manifest(self) -> dict[str, Any]:
        empty_manifest = {
            "parts": [[] for _ in range(self._new_buckets)],
            "next_part": 0,
            "batches": [],
        }
        return files.read_json(self.spark, self._manifest_path) or empty_manifest


def _add_to_ranges(ranges: list[list[int]], batch_id: int) -> list[list[int]]:
    """Add a batch ID to a list of inclusive ``[first, last]`` ranges, merging adjacent ranges."""
    merged: list[list[int]] = []
    for first, last in sorted([*ranges, [batch_id, batch_id]]):
        if merged and merged[-1][1] + 1 == first:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
