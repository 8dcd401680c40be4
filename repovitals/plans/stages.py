"""Materialized stage outputs that later runs reuse while their inputs are unchanged."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repovitals import __version__
from repovitals.sources import files
from repovitals.sources.bucketed import BucketSpec
from repovitals.sources.storage import read_parquet_with_schema, recover_output, store

RAN, REUSED = "ran", "reused"

_RESIZE_FACTOR = 4

log = logging.getLogger(__name__)


class Stages:
    """Cache of a job's stage outputs, each in a subdirectory of ``folder`` named after the stage.

    A stage is complete once it has a manifest, written last, with its input and output fingerprints.
    It is reused while its input files, settings, library version and output files are unchanged.
    A partially written stage has no manifest. A rebuilt stage has new files, which invalidates its
    downstream stages. Files are compared by name, size and modification time.

    Use one instance per run: each path's listing is cached until the instance writes to that path.
    ``outcomes`` records whether each stage of this run was executed or reused.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.outcomes: dict[str, str] = {}
        self._listings: dict[str, str] = {}

    def path(self, name: str) -> str:
        """Return the output path of a stage."""
        return f"{self.folder}/{name}"

    def list_together(self, paths: Sequence[str]) -> None:
        """Prefetch the listing digests of the paths that exist, in a single query.

        Otherwise each path needs its own query, plus one per stage that requests it concurrently.
        """
        uncached_paths = [path for path in paths if path not in self._listings]
        existing_paths = [
            path for path in uncached_paths if files.exists(self.spark, path)
        ]
        self._listings |= files.compute_listing_digests(self.spark, existing_paths)

    def buckets(self, requested: BucketSpec | None) -> BucketSpec | None:
        """Return this run's bucket spec, reusing the previous count unless it is far too small."""
        path = f"{self.folder}/_buckets.json"
        if requested and requested.count > _RESIZE_FACTOR * (
            files.read_json(self.spark, path) or 0
        ):
            files.write_json(self.spark, path, requested.count)
        return requested and requested._replace(count=files.read_json(self.spark, path))

    def run(
        self,
        name: str,
        write: Callable[[], object],
        reads: Sequence[str],
        settings: object = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Call ``write`` to populate :meth:`path`, unless the stage is complete and up to date.

        If ``write`` returns the DataFrame it wrote, its schema and ``buckets`` are saved in the
        manifest so that :meth:`stored` can read it.
        """
        input_digest = self._digest(reads, (settings, buckets) if buckets else settings)
        manifest = self._record(name)
        self.outcomes[name] = (
            REUSED if manifest and manifest["made_from"] == input_digest else RAN
        )
        if self.outcomes[name] == RAN:
            self._listings.pop(self.path(name), None)
            result = write()
            manifest = {
                "made_from": input_digest,
                "holds": self._digest([self.path(name)]),
            }
            if isinstance(result, DataFrame):
                manifest |= {"schema": result.schema.jsonValue(), "buckets": buckets}
            files.write_json(self.spark, self._record_path(name), manifest)
        log.info("stage %s: %s", name, self.outcomes[name])

    def table(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        reads: Sequence[str],
        settings: object = None,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Materialize a stage as a Parquet table via :meth:`run` and read it back."""

        def write() -> DataFrame:
            return store(compute(), self.folder, name, partition_by, buckets)

        self.run(name, write, reads, settings, buckets)
        return self.stored(name)

    def stored(self, name: str) -> DataFrame:
        """Read the table of a completed stage, even if it is stale."""
        manifest = self._record(name)
        if manifest is None:
            raise FileNotFoundError(f"there is no complete stage in {self.path(name)}")
        schema = StructType.fromJson(manifest["schema"])
        buckets = manifest.get("buckets")
        return read_parquet_with_schema(
            self.spark, self.path(name), schema, buckets and BucketSpec(*buckets)
        )

    def report(self) -> None:
        """Leave ``outcomes`` in the folder, as ``last_run.json``."""
        files.write_json(self.spark, f"{self.folder}/last_run.json", self.outcomes)

    def _record_path(self, name: str) -> str:
        return f"{self.path(name)}/_stage.json"

    def _record(self, name: str) -> dict | None:
        recover_output(self.spark, self.path(name))
        manifest = files.read_json(self.spark, self._record_path(name))
        return (
            manifest
            if manifest and manifest["holds"] == self._digest([self.path(name)])
            else None
        )

    def _digest(self, paths: Sequence[str], settings: object = None) -> str:
        for path in paths:
            if path not in self._listings:
                self._listings[path] = files.listing_digest(self.spark, path)
        digests = [self._listings[path] for path in paths]
        return hashlib.sha256(
            repr((digests, settings, __version__)).encode()
        ).hexdigest()
