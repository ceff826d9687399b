"""Jobs that prepare scatter plot data. Rendering is left to the caller."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.models.elastic_net import BY_TYPE, line_endpoints
from haulstats.models.points import (
    COST,
    DURATION,
    grid_counts,
    build_multi_target_points,
)
from haulstats.operators.ranking import sample_per_group
from haulstats.operators.route_days import history_stops
from haulstats.plans.inputs import read_history_points
from haulstats.sources.tables import read_table
from haulstats.storage.scratch import materialize


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and feature of every training point for the duration, total weight and cost models."""
    stops = history_stops(read_table(spark, data_dir, "stop_history"))
    return build_multi_target_points(
        stops, read_table(spark, data_dir, "route_summary")
    )


def scatter_density(
    spark: SparkSession, data_dir: str, parcels_step: int = 5, cost_step: float = 10.0
) -> DataFrame:
    """Bin cost and parcel count into a 2D histogram so that any number of points can be plotted."""
    parcels = F.col("feature").cast("bigint")
    cost = F.col("label")
    # Avoid floor(): it returns a bigint, which an erroneously large cost can overflow.
    truncated_cost = cost - cost % cost_step
    return grid_counts(
        read_history_points(spark, data_dir, COST),
        BY_TYPE,
        parcels_from=parcels - F.pmod(parcels, F.lit(parcels_step)),
        cost_from=F.when(truncated_cost > cost, truncated_cost - cost_step).otherwise(
            truncated_cost
        ),
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of duration points, stratified by vehicle type to retain rare types."""
    points = read_history_points(spark, data_dir, DURATION).select(
        "row_id",
        "vehicle_type",
        F.col("feature").alias("weight"),
        F.col("label").cast("int").alias("minutes"),
    )
    sample = sample_per_group(
        materialize(points, "points"), BY_TYPE, "row_id", size, seed
    )
    return sample.select(*points.columns, "population")


def fitted_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints of each vehicle type's duration regression line, to overlay on its scatter plot."""
    return line_endpoints(read_history_points(spark, data_dir, DURATION))
