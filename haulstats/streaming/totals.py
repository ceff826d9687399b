"""Streaming jobs that maintain running aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haulstats.functions.keys import ROUTE_DAY, has_route_day, month_clustering_key
from haulstats.functions.values import as_date, as_minutes, finite_or_null, utc_date
from haulstats.operators.execution import filter_parseable
from haulstats.operators.ranking import get_latest_per_key
from haulstats.operators.route_days import (
    combine_loads,
    history_stops,
    aggregate_loads_by_type,
    extract_valid_stops,
)
from haulstats.operators.stop_log import weight_stops
from haulstats.operators.weights import (
    STATISTICS_SCHEMA,
    has_weight_group,
    weight_statistics,
)
from haulstats.operators.words import count_words
from haulstats.storage.folders import Folder
from haulstats.storage.keyed_table import KeyedTable
from haulstats.storage.scratch import output_folder
from haulstats.streaming.arrivals import replay_table
from haulstats.streaming.job import StatefulAggregationJob, UpsertJob


class WeightGroupStatistics(StatefulAggregationJob):
    """Publishes ``statistics`` for the weight groups updated by each batch of log lines."""

    def __init__(self, folder: Folder):
        def get_latest_records(df: DataFrame) -> DataFrame:
            return get_latest_per_key(df, ["weight_group"], "n")

        super().__init__(
            folder,
            KeyedTable(folder / "statistics", STATISTICS_SCHEMA, get_latest_records),
        )

    def aggregate(self, lines: DataFrame) -> DataFrame:
        return weight_statistics(weight_stops(lines))


class IntakeWindows(StatefulAggregationJob):
    """Publishes stop, weight and late-stop totals per weight group in six-hour ``windows`` with a two-hour slide."""

    SCHEMA = "window_start timestamp, weight_group string, stops bigint, weight double, late_stops bigint"
    LATE_AFTER_DAYS = 2

    def __init__(self, folder: Folder):
        def get_latest_records(df: DataFrame) -> DataFrame:
            return get_latest_per_key(df, ["window_start", "weight_group"], "stops")

        month = F.trunc(utc_date(F.col("window_start")), "month")
        super().__init__(
            folder,
            KeyedTable(folder / "windows", self.SCHEMA, get_latest_records, month),
        )

    def aggregate(self, stops: DataFrame) -> DataFrame:
        delay_days = F.datediff(
            utc_date(F.col("received_at")), as_date(F.col("stop_date"))
        )
        return (
            stops.where(has_weight_group())
            .withColumn("late", delay_days >= self.LATE_AFTER_DAYS)
            .groupBy(
                F.window("received_at", "6 hours", "2 hours")["start"].alias(
                    "window_start"
                ),
                "weight_group",
            )
            .agg(
                F.count("*").alias("stops"),
                F.coalesce(F.sum(finite_or_null(F.col("weight"))), F.lit(0.0)).alias(
                    "weight"
                ),
                F.count_if("late").alias("late_stops"),
            )
        )


class WordCounts(UpsertJob):
    """Adds each batch's word counts to the stored ``counts``."""

    def __init__(self, folder: Folder):
        def sum_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy("word").agg(F.sum("n").alias("n"))

        super().__init__(
            folder, KeyedTable(folder / "counts", "word string, n bigint", sum_counts)
        )

    def changes(self, lines: DataFrame) -> DataFrame:
        return count_words(lines)


class RouteDayTotals(UpsertJob):
    """Merges each batch of log lines into the stored ``route_days``.

    Each row stores its first stop's position, so an earlier stop arriving out of order can update its vehicle type.
    """

    SCHEMA = (
        "route string, stop_date string, vehicle_type string, stops bigint, weight double, "
        "last_received_at timestamp, position decimal(38,0)"
    )

    def __init__(self, folder: Folder):
        def merge_totals(loads: DataFrame) -> DataFrame:
            return combine_loads(loads, ["weight"], ["last_received_at"])

        super().__init__(
            folder,
            KeyedTable(
                folder / "route_days", self.SCHEMA, merge_totals, month_clustering_key()
            ),
        )

    def changes(self, lines: DataFrame) -> DataFrame:
        stops = extract_valid_stops(lines).withColumnRenamed(
            "received_at", "last_received_at"
        )
        return aggregate_loads_by_type(stops, ["weight"], ["last_received_at"])

    def result(self) -> DataFrame:
        return self.table.read().drop("position")


class RouteDayJoin(UpsertJob):
    """Joins a stream of stops with a stream of summary rows on route-day, regardless of arrival order.

    A native stream-stream join would keep every stop in state indefinitely and could not update a match.
    Instead, both streams upsert one row per route-day in ``route_days``, which is matched once both sides arrive.
    """

    SCHEMA = (
        "route string, stop_date string, vehicle_type string, weight double, position bigint, "
        "row_id bigint, total_minutes int"
    )

    def __init__(self, folder: Folder):
        super().__init__(
            folder,
            KeyedTable(
                folder / "route_days", self.SCHEMA, self.changes, month_clustering_key()
            ),
        )

    def writer(self, stops: DataFrame, summary: DataFrame) -> DataStreamWriter:
        loads = history_stops(stops, ["weight"]).select(
            *ROUTE_DAY, "vehicle_type", "weight", "position"
        )
        parsed_summary = filter_parseable(
            summary.where(has_route_day()),
            total_minutes=as_minutes(F.col("total_time")),
        )
        durations = parsed_summary.select(*ROUTE_DAY, "row_id", "total_minutes")
        return super().writer(loads.unionByName(durations, allowMissingColumns=True))

    def changes(self, partial_rows: DataFrame) -> DataFrame:
        return partial_rows.groupBy(*ROUTE_DAY).agg(
            F.min_by("vehicle_type", "position").alias("vehicle_type"),
            F.sum("weight").alias("weight"),
            F.min("position").alias("position"),
            F.max("row_id").alias("row_id"),
            F.max_by("total_minutes", "row_id").alias("total_minutes"),
        )

    def result(self) -> DataFrame:
        return self.table.read().dropna(subset=["position", "row_id"]).drop("position")

    def waiting(self) -> DataFrame:
        """Return the unmatched route-days, which so far have only stops or only a summary."""
        return (
            self.table.read()
            .where(F.col("position").isNull() | F.col("row_id").isNull())
            .drop("position")
        )


def stream_weight_group_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the weight statistics per weight group as log lines arrive."""
    folder = output_folder(spark, output_dir, "weight-statistics")
    return WeightGroupStatistics(folder).catch_up(
        replay_table(data_dir, "stop_log", folder)
    )


def stream_intake_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate stop count, total weight and late-stop count per weight group over sliding windows."""
    folder = output_folder(spark, output_dir, "intake-windows")
    return IntakeWindows(folder).catch_up(
        replay_table(data_dir, "stop_history", folder)
    )


def stream_word_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update word counts as text arrives."""
    folder = output_folder(spark, output_dir, "word-counts")
    return WordCounts(folder).catch_up(replay_table(data_dir, "text_lines", folder))


def stream_route_day_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update route-day totals as log lines arrive, including corrections for late-arriving stops."""
    folder = output_folder(spark, output_dir, "route-day-totals")
    return RouteDayTotals(folder).catch_up(replay_table(data_dir, "stop_log", folder))


def stream_route_day_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the stop and summary streams, upserting one row per route-day."""
    folder = output_folder(spark, output_dir, "route-day-matches")
    stops = replay_table(data_dir, "stop_history", folder)
    summary = replay_table(data_dir, "route_summary", folder)
    return RouteDayJoin(folder).catch_up(stops, summary)
