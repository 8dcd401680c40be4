"""A versioned Parquet table that stays readable while new versions are published."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repovitals.sources import files
from repovitals.sources.storage import read_parquet_with_schema, store

_VERSION_FILE_PATTERN = re.compile(r"(\d+)\.json")
_SCHEMA_FILE = "_schema.json"

log = logging.getLogger(__name__)


class TableVersion(NamedTuple):
    """A version ``number``, starting at 1, and the name of its data folder (``content``)."""

    number: int
    content: str


class PublishedTable:
    """A versioned Parquet table in ``folder``. Readers get the latest version by default.

    Each version's data is written once to its own immutable folder and committed atomically by
    creating a small metadata file with the next version number. If a run fails at any point,
    readers see either the complete old version or the complete new one, and queries on the old
    version are unaffected. No data is copied, even on an object store.

    If ``name`` is given, a catalog view of that name is repointed to each new version in a single
    statement, so SQL readers do not need this class.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.name = name

    def numbers(self) -> list[int]:
        """Return all version numbers in ascending order."""
        matches = map(
            _VERSION_FILE_PATTERN.fullmatch,
            files.list_dir(self.spark, f"{self.folder}/versions"),
        )
        return sorted(int(match[1]) for match in matches if match)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the version with the given number, or the latest by default."""
        number = max(self.numbers(), default=1) if number is None else number
        metadata = files.read_json(self.spark, self._entry_path(number))
        if metadata is None:
            raise FileNotFoundError(f"{self.folder} has no version {number}")
        return TableVersion(**metadata)

    def read(self, number: int | None = None) -> DataFrame:
        """Read the given :meth:`version`, or the latest by default."""
        path = self._content_path(self.version(number).content)
        schema = StructType.fromJson(
            files.read_json(self.spark, f"{path}/{_SCHEMA_FILE}")
        )
        return read_parquet_with_schema(self.spark, path, schema)

    def publish(
        self,
        build_df: Callable[[], DataFrame],
        fingerprint: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> TableVersion:
        """Publish the result of ``build_df`` as the latest version and return that version.

        ``fingerprint`` is a digest of all inputs to the data. If it matches the latest version, no
        version is added. Data already written for it by an interrupted run is reused.
        """
        content_id = fingerprint or uuid.uuid4().hex
        schema_path = f"{self._content_path(content_id)}/{_SCHEMA_FILE}"
        if not files.exists(self.spark, schema_path):
            stored_df = store(
                build_df(), f"{self.folder}/contents", content_id, partition_by
            )
            if not stored_df.inputFiles():
                # An empty partitioned table has no data file for a view to infer the schema from.
                stored_df.write.parquet(self._content_path(content_id), mode="append")
            files.write_json(self.spark, schema_path, stored_df.schema.jsonValue())
        return self.switch_to(content_id)

    def roll_back(self, number: int) -> TableVersion:
        """Republish an earlier version without copying its data."""
        return self.switch_to(self.version(number).content)

    def switch_to(self, content_id: str) -> TableVersion:
        """Commit fully written data as the latest version. If two commits race, one fails."""
        latest = self.version() if self.numbers() else TableVersion(0, "")
        if latest.content != content_id:
            latest = TableVersion(latest.number + 1, content_id)
            path = self._entry_path(latest.number)
            files.write_json(self.spark, path, latest._asdict(), overwrite=False)
        if self.name:
            location = files.qualify_path(
                self.spark, self._content_path(content_id)
            ).replace("`", "``")
            command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
            self.spark.sql(
                f"{command} VIEW {self.name} AS SELECT * FROM parquet.`{location}`"
            )
        log.info("%s is at version %d", self.name or self.folder, latest.number)
        return latest

    def superseded(self, keep: int = 1) -> list[str]:
        """List the data folders not referenced by the last ``keep`` versions.

        They are safe to delete once no run is using them.
        """
        retained_ids = {
            self.version(number).content for number in self.numbers()[-keep:]
        }
        content_ids = files.list_dir(self.spark, f"{self.folder}/contents")
        return [
            self._content_path(content_id)
            for content_id in content_ids
            if content_id not in retained_ids
        ]

    def _entry_path(self, number: int) -> str:
        return f"{self.folder}/versions/{number:06d}.json"

    def _content_path(self, content_id: str) -> str:
        return f"{self.folder}/contents/{content_id}"
