"""Base classes for streaming jobs, providing a job directory, checkpointing and exactly-once output."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulstats.session import session_settings
from haulstats.storage.folders import Folder
from haulstats.storage.keyed_table import KeyedTable

STATE_PARTITIONS_SETTING = "spark.haulstats.statePartitions"

# Prevents jobs that start concurrently from treating each other's overrides as the original session config.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its tables and ``checkpoint`` under ``folder``.

    When restarted with the same directory and sources, it resumes from the checkpoint. It fails to start
    if the checkpoint has been lost, since it could no longer distinguish new batches from committed ones.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def settings(self) -> dict[str, str]:
        """Return the session config overrides for this job's query."""
        return {}

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint = self.folder / "checkpoint"
        start_marker = self.folder / "_started"
        if start_marker.exists() and not checkpoint.exists():
            raise FileNotFoundError(
                f"{checkpoint} is gone; restore it, or start afresh in a new folder"
            )
        checkpoint.create()
        start_marker.create()
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the overrides can be reverted afterwards.
        with _START_LOCK, session_settings(self.folder.spark, self.settings()):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


class ForeachBatchJob(StreamJob):
    """A job that writes through ``foreachBatch``. Spark may replay the last batch after a restart."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)


class UpsertJob(ForeachBatchJob):
    """A job that computes the changes from each batch and upserts them into a keyed table."""

    def __init__(self, folder: Folder, table: KeyedTable):
        super().__init__(folder)
        self.table = table

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for one batch, in the table's schema."""
        return batch_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(self.changes(batch_df), str(batch_id))

    def result(self) -> DataFrame:
        return self.table.read()


class StatefulAggregationJob(UpsertJob):
    """A job that keeps a small aggregate in Spark's state store and upserts the updated rows into a table."""

    def settings(self) -> dict[str, str]:
        # Each partition writes a state file per batch. With map-side aggregation, a few partitions are enough.
        return {
            "spark.sql.shuffle.partitions": self.folder.spark.conf.get(
                STATE_PARTITIONS_SETTING, "4"
            )
        }

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Return the running aggregate, in the table's schema."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.merge(batch_df, str(batch_id)):
            # The batch is already merged, but Spark commits its state only if its rows are evaluated.
            batch_df.write.format("noop").mode("append").save()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return super().writer(self.aggregate(stream)).outputMode("update")
