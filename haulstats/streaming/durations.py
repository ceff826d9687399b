"""Streaming jobs that refit the duration models on summary rows or score summary rows against them.

Stops are a static input here. They are aggregated once into the job directory, and each batch reads
only the route-day buckets for the months it references.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.keys import month_clustering_key
from haulstats.models.elastic_net import (
    BY_TYPE,
    MODEL_COLUMNS,
    MODEL_SCHEMA,
    fit,
    residuals,
    solve,
)
from haulstats.models.moments import MOMENTS_SCHEMA, compute_moments, pool_moments
from haulstats.models.points import DURATION, build_training_points
from haulstats.operators.joins import load_lookup, save_lookup
from haulstats.operators.route_days import (
    ROUTE_DAY_TYPE_KEY,
    combine_loads,
    history_stops,
    aggregate_loads_by_type,
)
from haulstats.sources.tables import read_table
from haulstats.storage.folders import Folder
from haulstats.storage.keyed_table import KeyedTable
from haulstats.storage.scratch import output_folder
from haulstats.streaming.arrivals import replay_table
from haulstats.streaming.job import ForeachBatchJob, UpsertJob

ALERTS_FROM = datetime(2023, 11, 1, tzinfo=UTC)


class ModelRefresh(UpsertJob):
    """Publishes each vehicle type's duration model after every batch.

    The ``models`` table stores the moments alongside the coefficients. Each batch's moments are pooled
    with the stored ones, so earlier summary rows are never reread.
    """

    SCHEMA = f"vehicle_type string, {MOMENTS_SCHEMA}, slope double, intercept double, rmse double, r2 double"

    def __init__(self, folder: Folder, history: DataFrame):
        def refit(partial_moments: DataFrame) -> DataFrame:
            return solve(pool_moments(partial_moments, BY_TYPE))

        super().__init__(folder, KeyedTable(folder / "models", self.SCHEMA, refit))
        self.route_days = _init_route_day_table(folder, history)

    def changes(self, summary: DataFrame) -> DataFrame:
        return solve(
            compute_moments(_build_duration_points(self.route_days, summary), BY_TYPE)
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*BY_TYPE, *MODEL_COLUMNS)


class DurationAlerts(ForeachBatchJob):
    """Appends a summary row to ``alerts`` when its duration exceeds the prediction by more than two RMSEs.

    The ``models`` are fitted on the rows of ``past_summary`` received before ``alerts_from`` and saved
    before the stream starts. A restarted job reuses them. Only rows received at or after that cutoff can alert.
    """

    SCHEMA = "row_id bigint, route string, stop_date string, vehicle_type string, minutes int, predicted_minutes double"
    MIN_TRAINING_POINTS = 10
    ALLOWED_RMSES = 2

    def __init__(
        self,
        folder: Folder,
        history: DataFrame,
        past_summary: DataFrame,
        alerts_from: datetime,
    ):
        super().__init__(folder)
        self.route_days = _init_route_day_table(folder, history)
        self.alerts = folder / "alerts"
        self.is_new = F.col("received_at") >= F.timestamp_seconds(
            F.lit(alerts_from.timestamp())
        )
        if not (folder / "models").exists():
            points = _build_duration_points(
                self.route_days, past_summary.where(~self.is_new)
            )
            save_lookup(
                fit(points).where(F.col("n") >= self.MIN_TRAINING_POINTS),
                folder / "models",
            )

    def apply(self, summary: DataFrame, batch_id: int) -> None:
        points = _build_duration_points(self.route_days, summary.where(self.is_new))
        scored_df = residuals(points, load_lookup(self.folder / "models", MODEL_SCHEMA))
        alerts = scored_df.where(
            F.col("residual") > self.ALLOWED_RMSES * F.col("rmse")
        ).select(
            "row_id",
            *ROUTE_DAY_TYPE_KEY,
            F.col("label").cast("int").alias("minutes"),
            F.col("prediction").alias("predicted_minutes"),
        )
        (self.alerts / f"batch={batch_id}").write_table_once(alerts)

    def result(self) -> DataFrame:
        return self.alerts.read_parts(self.alerts.names(), self.SCHEMA)


def stream_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refit each vehicle type's duration model as summary rows arrive."""
    folder = output_folder(spark, output_dir, "model-refresh")
    job = ModelRefresh(folder, read_table(spark, data_dir, "stop_history"))
    return job.catch_up(replay_table(data_dir, "route_summary", folder))


def stream_duration_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alerts_from: datetime = ALERTS_FROM,
) -> DataFrame:
    """Emit an alert when an incoming summary's route-day duration far exceeds the saved model's prediction."""
    folder = output_folder(spark, output_dir, "duration-alerts")
    history = read_table(spark, data_dir, "stop_history")
    summary = read_table(spark, data_dir, "route_summary")
    job = DurationAlerts(folder, history, summary, alerts_from)
    return job.catch_up(replay_table(data_dir, "route_summary", folder))


def _init_route_day_table(folder: Folder, history: DataFrame) -> KeyedTable:
    schema = "route string, stop_date string, vehicle_type string, stops bigint, weight double, position bigint"
    table = KeyedTable(
        folder / "route_days",
        schema,
        lambda loads: combine_loads(loads, ["weight"]),
        month_clustering_key(),
    )
    table.merge(
        aggregate_loads_by_type(history_stops(history, ["weight"]), ["weight"]),
        "history",
    )
    return table


def _build_duration_points(route_days: KeyedTable, summary: DataFrame) -> DataFrame:
    features = route_days.read(near=summary).withColumnRenamed("weight", "feature")
    return build_training_points(features, summary, DURATION.label)
