"""File stream sources for incoming exports, and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from repovitals.sources.csv import is_csv, stream_csv
from repovitals.sources.keyed_table import KeyedTable
from repovitals.sources.schemas import EXPORT_SCHEMAS, to_ddl
from repovitals.sources.storage import store


def read_file_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files arriving in ``folder``, using the export schema of ``table``.

    Files are read as CSV if the folder is named like ``x.csv``, and as Parquet otherwise.
    """
    if is_csv(folder):
        return stream_csv(
            spark, folder, EXPORT_SCHEMAS[table], maxFilesPerTrigger=files_per_batch
        )
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(to_ddl(EXPORT_SCHEMAS[table])).parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their table and checkpoint in one shared ``folder``.

    With a trigger ``interval`` such as ``"5 minutes"``, the job runs until stopped; without one, it
    processes the available data and exits. Restarting on the same folder neither loses nor
    duplicates rows. No job uses a watermark, so late data is never dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.interval = interval

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the current contents of the output table."""

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.folder}/progress"
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def _append(self, name: str, df: DataFrame, batch: int) -> None:
        """Write a micro-batch to its own partition, which is overwritten on replay."""
        store(df, f"{self.folder}/{name}", f"batch={batch}")

    def _appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}").drop("batch")


def upsert_updates(table: KeyedTable, updates_df: DataFrame, batch: int) -> None:
    """Upsert the rows that a stateful aggregation updated in one micro-batch."""
    if table.has(batch):
        # A batch replayed after a crash must still be executed, or its state is never committed.
        updates_df.write.format("noop").mode("append").save()
    else:
        table.apply(updates_df, batch)
