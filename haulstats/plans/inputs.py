"""Inputs that many jobs derive in the same way from the stop history and the route summary."""

from pyspark.sql import DataFrame, SparkSession

from haulstats.functions.keys import ROUTE_DAY
from haulstats.models.points import Target, route_day_features, build_training_points
from haulstats.operators.joins import join_lookup
from haulstats.operators.route_days import history_stops, aggregate_route_days
from haulstats.sources.tables import read_table

LOAD_COLUMNS = ("stops", "weight", "parcels")


def read_history_features(
    spark: SparkSession, data_dir: str, measure: str
) -> DataFrame:
    """Aggregate the stop history by route-day, returning the sum of ``measure`` as ``feature``."""
    return route_day_features(
        history_stops(read_table(spark, data_dir, "stop_history"), [measure]), measure
    )


def read_history_points(
    spark: SparkSession, data_dir: str, target: Target
) -> DataFrame:
    """Build training points for ``target`` from the route-days in the stop history."""
    summary = read_table(spark, data_dir, "route_summary")
    return build_training_points(
        read_history_features(spark, data_dir, target.measure), summary, target.label
    )


def read_history_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``LOAD_COLUMNS`` per route-day, using only stops with both a finite weight and a parcel count."""
    measures = ["weight", "parcels"]
    return aggregate_route_days(
        history_stops(read_table(spark, data_dir, "stop_history"), measures), measures
    ).drop("position")


def read_summaries_with_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the route summary with the totals from ``read_history_loads`` on the route-day key."""
    return join_lookup(
        read_table(spark, data_dir, "route_summary"),
        read_history_loads(spark, data_dir),
        ROUTE_DAY,
    )
