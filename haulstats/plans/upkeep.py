"""Incremental maintenance of stored tables.

Both merge jobs track the input rows they have applied. When rerun on the same output folder, after an
interruption or with new input, they process exactly the unapplied rows, regardless of id order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.keys import has_route_day, month_clustering_key
from haulstats.functions.values import finite_or_null, month_of
from haulstats.operators.route_days import (
    ROUTE_DAY_TYPE_KEY,
    combine_loads,
    history_stops,
    aggregate_loads_by_type,
    extract_valid_stops,
)
from haulstats.operators.summary import (
    ORIGIN_CORRECTION,
    ORIGIN_SUMMARY,
    to_version_records,
    latest_versions,
    parse_csv_lines,
)
from haulstats.sources.tables import read_table
from haulstats.storage.applied_rows import iter_unapplied_batches
from haulstats.storage.folders import Folder
from haulstats.storage.keyed_table import KeyedTable
from haulstats.storage.scratch import materialize, output_folder, temporary_table

UNKNOWN_MONTH = "unknown"

_HISTORY_BATCH = "stop_history"


class CurrentSummaryTable:
    """Stores the latest version of each route-day in ``summary`` and versions with a missing key in ``set_aside``.

    Merges are idempotent and order-independent.
    """

    SCHEMA = (
        "route string, stop_date string, m string, total_distance string, total_weight string, "
        "total_time string, total_cost string, received_at timestamp, origin string, source_id bigint"
    )

    def __init__(self, folder: Folder):
        self.folder = folder
        self.table = KeyedTable(
            folder / "summary", self.SCHEMA, latest_versions, month_clustering_key()
        )

    def merge(self, versions: DataFrame, batch_id: str) -> None:
        """Upsert a batch of rows produced by ``to_version_records``."""
        quarantine_folder = self.folder / "set_aside"
        quarantined_df = quarantine_folder.read_parts(
            quarantine_folder.names(), self.SCHEMA
        )
        missing_key_df = versions.where(~has_route_day()).join(
            quarantined_df, ["origin", "source_id"], "left_anti"
        )
        (quarantine_folder / f"batch={batch_id}").write_table_once(missing_key_df)
        self.table.merge(versions.where(has_route_day()), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("source_id")


class IncrementalRouteDayTable:
    """Route-day totals initialized from the stop history and updated incrementally from the log."""

    SCHEMA = (
        "route string, stop_date string, vehicle_type string, stops bigint, weight double, "
        "new_stops bigint, position decimal(38,0)"
    )
    SUMS = ("weight", "new_stops")

    def __init__(self, folder: Folder):
        self.table = KeyedTable(
            folder,
            self.SCHEMA,
            partial(combine_loads, sums=self.SUMS),
            month_clustering_key(),
        )

    def merge_history(self, history: DataFrame, batch_id: str) -> None:
        stops = history_stops(history, ["weight"]).withColumn("new_stops", F.lit(0))
        self.table.merge(aggregate_loads_by_type(stops, self.SUMS), batch_id)

    def merge_log(self, lines: DataFrame, batch_id: str) -> None:
        """Add the stops in ``lines`` to the totals, unless ``batch_id`` has already been applied."""
        loads = aggregate_loads_by_type(
            extract_valid_stops(lines).withColumn("new_stops", F.lit(1)), self.SUMS
        )
        # Offset the position so that all log stops sort after all history stops.
        offset_position = F.col("position") + F.lit("1e30").cast("decimal(31,0)")
        self.table.merge(loads.withColumn("position", offset_position), batch_id)

    def read(self) -> DataFrame:
        """Return the totals with a ``change`` column for the log's effect on each row: kept, inserted or updated."""
        new_stops = F.col("new_stops")
        change = (
            F.when(new_stops == 0, "kept")
            .when(new_stops == F.col("stops"), "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            *ROUTE_DAY_TYPE_KEY, "stops", "weight", change.alias("change")
        )


def summary_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the correction files into the stored summary, keeping the latest row per route-day."""
    target = CurrentSummaryTable(output_folder(spark, output_dir, "current-summary"))
    summary = to_version_records(
        read_table(spark, data_dir, "route_summary"), ORIGIN_SUMMARY, "row_id"
    )
    for batch, batch_id in iter_unapplied_batches(
        target.table, "route_summary", summary, "source_id", 1
    ):
        target.merge(batch, batch_id)
    corrections = parse_csv_lines(read_table(spark, data_dir, "summary_lines"))
    with temporary_table(
        to_version_records(corrections, ORIGIN_CORRECTION, "line_id"), "corrections"
    ) as versions:
        for batch, batch_id in iter_unapplied_batches(
            target.table, "summary_lines", versions, "source_id", batches
        ):
            target.merge(batch, batch_id)
    return target.read()


def route_day_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Initialize route-day totals from the stop history, then merge in the stop log in batches.

    The history is static, so only the first run reads it.
    """
    totals = IncrementalRouteDayTable(output_folder(spark, output_dir, "route-days"))
    if _HISTORY_BATCH not in totals.table.applied_batches():
        totals.merge_history(
            read_table(spark, data_dir, "stop_history"), _HISTORY_BATCH
        )
    log = read_table(spark, data_dir, "stop_log")
    for lines, batch_id in iter_unapplied_batches(
        totals.table, "stop_log", log, "line_id", batches
    ):
        totals.merge_log(lines, batch_id)
    return totals.read()


def history_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the history, rewrite it partitioned by month and return monthly reconciliation totals.

    A rerun overwrites only the partitions it writes. If an earlier run was interrupted during a partition
    swap, that swap is completed first.
    """
    folder = output_folder(spark, output_dir, "history")
    folder.finish_replacing()
    history = read_table(spark, data_dir, "stop_history")
    month = F.coalesce(month_of(F.col("stop_date")), F.lit(UNKNOWN_MONTH)).alias(
        "month"
    )
    input_counts = (
        history.groupBy("stop_date")
        .count()
        .groupBy(month)
        .agg(F.sum("count").alias("rows_read"))
    )
    # Materialize the counts before writing, because the output folder may be the input table itself.
    input_counts = materialize(input_counts, "rows-read")
    compacted = history.dropDuplicates(["stop_id"]).select("*", month)
    folder.replace_partitions(compacted, "month")

    output_stats = (
        folder.read_table(compacted.schema)
        .groupBy("month")
        .agg(
            F.count("*").alias("rows_written"),
            F.min("stop_id").alias("first_stop_id"),
            F.max("stop_id").alias("last_stop_id"),
            F.sum(finite_or_null(F.col("weight"))).alias("weight"),
        )
    )
    return input_counts.join(output_stats, "month")
