"""Streaming jobs that ingest and deduplicate stop records."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from haulstats.operators.stop_log import route_reading
from haulstats.plans.ingest import RECORD_KEY_SCHEMA, stop_table
from haulstats.sources.tables import SCHEMAS
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import output_folder
from haulstats.streaming.arrivals import replay_table
from haulstats.streaming.job import ForeachBatchJob, StreamJob

ARRIVED_STOP_SCHEMA = f"{RECORD_KEY_SCHEMA}, received_at timestamp, route string, stop_date string, vehicle_type string, weight double"

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Tracking the row count only feeds a progress metric and would double the state lookups.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


class StopIngest(ForeachBatchJob):
    """Parses log lines once, appending valid stops to ``stops`` and all other records to ``quarantine``."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = stop_table(folder, ARRIVED_STOP_SCHEMA)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        self.table.append(route_reading(lines), str(batch_id))

    def result(self) -> DataFrame:
        return self.table.accepted()


class StopDeduplication(StreamJob):
    """Deduplicates stops by ``stop_id`` and appends the first occurrence to ``stops``.

    Duplicates can arrive at any time, so IDs are never evicted from state. Unless the session configures
    a state store provider, RocksDB is used to keep state on disk and off the executor heap.
    """

    def writer(self, stops: DataFrame) -> DataStreamWriter:
        deduplicated_df = _deduplicate_locally(stops).dropDuplicates(["stop_id"])
        return deduplicated_df.writeStream.format("parquet").option(
            "path", (self.folder / "stops").path
        )

    def settings(self) -> dict[str, str]:
        return {
            key: self.folder.spark.conf.get(key, default)
            for key, default in _STATE_ON_DISK.items()
        }

    def result(self) -> DataFrame:
        return (self.folder / "stops").read_table(SCHEMAS["stop_history"])


def stream_stop_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming log lines into the stop and quarantine tables, writing each record exactly once."""
    folder = output_folder(spark, output_dir, "stop-ingest")
    return StopIngest(folder).catch_up(replay_table(data_dir, "stop_log", folder))


def stream_stop_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming stops, regardless of how often or how late duplicates arrive."""
    folder = output_folder(spark, output_dir, "stop-dedup")
    return StopDeduplication(folder).catch_up(
        replay_table(data_dir, "stop_history", folder)
    )


def _deduplicate_locally(stops: DataFrame) -> DataFrame:
    """Drop duplicate stops within each Arrow record batch, before the shuffle.

    On a stream, ``dropDuplicates`` shuffles every row before dropping any, so a heavily duplicated
    ``stop_id`` would cause skew by sending all its rows to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["stop_id"], return_index=True)[1])

    return stops.mapInArrow(deduplicate_batches, stops.schema)
