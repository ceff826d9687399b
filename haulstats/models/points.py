"""Build training points by joining route-day totals (``feature``) to summary rows (``label``)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstats.functions.keys import ROUTE_DAY
from haulstats.functions.status import NO_STOPS, is_valid
from haulstats.functions.values import finite_or_null
from haulstats.operators.joins import join_lookup
from haulstats.operators.route_days import ROUTE_DAY_TYPE_KEY, aggregate_route_days
from haulstats.operators.summary import parse_label, with_label


@dataclass(frozen=True)
class Target:
    """A prediction target: a summary ``label`` predicted from the route-day total of a stop ``measure``."""

    name: str
    measure: str
    label: str


DURATION = Target("duration", measure="weight", label="total_minutes")
TOTAL_WEIGHT = Target("total_weight", measure="weight", label="total_weight")
COST = Target("cost", measure="parcels", label="total_cost")
TARGETS = (DURATION, TOTAL_WEIGHT, COST)

POINT_SCHEMA = "row_id bigint, route string, stop_date string, vehicle_type string, feature double, label double"
POINT_COLUMNS = ("row_id", *ROUTE_DAY_TYPE_KEY, "feature", "label")


def route_day_features(stops: DataFrame, measure: str) -> DataFrame:
    """Return each route-day with its vehicle type and the sum of ``measure`` as a double ``feature`` column."""
    features = stops.withColumn("feature", F.col(measure).cast("double"))
    return aggregate_route_days(features, ["feature"]).select(
        *ROUTE_DAY_TYPE_KEY, "feature"
    )


def build_training_points(
    route_days: DataFrame, summary: DataFrame, label: str
) -> DataFrame:
    """Return one point per summary row that has a parseable ``label`` and a matching route-day."""
    labelled = with_label(summary, label).where(F.col("label").isNotNull())
    return join_lookup(labelled, route_days, ROUTE_DAY).select(*POINT_COLUMNS)


def validate_points(
    route_days: DataFrame, summary: DataFrame, label: str, strict: bool = False
) -> DataFrame:
    """Return every summary row with a ``status``: ok for valid points, otherwise the rejection reason."""
    joined = join_lookup(
        with_label(summary, label, strict), route_days, ROUTE_DAY, "left"
    )
    status = F.when(is_valid() & F.col("feature").isNull(), NO_STOPS).otherwise(
        F.col("status")
    )
    return joined.withColumn("status", status)


def build_multi_target_points(
    stops: DataFrame, summary: DataFrame, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Build points for several targets with one shared aggregation and join. ``model`` holds the target name.

    A stop contributes only to the measures it has, so a route-day's vehicle type can differ by measure.
    """
    measures = sorted({target.measure for target in targets})
    joined = join_lookup(summary, _aggregate_measures(stops, measures), ROUTE_DAY)
    point_structs = [
        F.struct(
            F.lit(target.name).alias("model"),
            F.col(f"{target.measure}_type").alias("vehicle_type"),
            parse_label(target.label).cast("double").alias("label"),
            F.col(target.measure).alias("feature"),
        )
        for target in targets
    ]
    unpivoted = joined.select("row_id", F.inline(F.array(*point_structs))).dropna(
        subset=["label", "feature"]
    )
    return unpivoted.select("model", "row_id", "vehicle_type", "label", "feature")


def grid_counts(
    points: DataFrame, group_cols: Sequence[str], **bins: Column
) -> DataFrame:
    """Count points per group and grid cell, with each cell's ``share`` of its group."""
    counts = points.groupBy(
        *group_cols, *(expr.alias(name) for name, expr in bins.items())
    ).agg(F.count("*").alias("n"))
    totals = counts.groupBy(*group_cols).agg(F.sum("n").alias("total"))
    return (
        join_lookup(counts, totals, group_cols)
        .withColumn("share", F.col("n") / F.col("total"))
        .drop("total")
    )


def _aggregate_measures(stops: DataFrame, measures: Sequence[str]) -> DataFrame:
    type_aggs, route_day_aggs = [], []
    for measure in measures:
        value = finite_or_null(F.col(measure).cast("double"))
        first_position = F.min(F.when(value.isNotNull(), F.col("position")))
        type_aggs += [
            F.sum(value).alias(measure),
            first_position.alias(f"{measure}_first"),
        ]
        first_vehicle_type = F.min_by("vehicle_type", f"{measure}_first")
        route_day_aggs += [
            F.sum(measure).alias(measure),
            first_vehicle_type.alias(f"{measure}_type"),
        ]
    return (
        stops.groupBy(*ROUTE_DAY_TYPE_KEY)
        .agg(*type_aggs)
        .groupBy(*ROUTE_DAY)
        .agg(*route_day_aggs)
    )
