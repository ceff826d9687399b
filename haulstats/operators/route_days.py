"""Aggregate stops into route-days.

A route-day is assigned the vehicle type of its first stop. Stops are ordered by a numeric ``position``
column, so the result is deterministic regardless of partitioning or row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstats.functions.keys import ROUTE_DAY, has_route_day, log_position
from haulstats.functions.values import is_finite
from haulstats.operators.stop_log import route_stops

ROUTE_DAY_TYPE_KEY = (*ROUTE_DAY, "vehicle_type")


def history_stops(history: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Return historical stops that have a route-day, a vehicle type and a finite value for each measure."""
    stops = history.where(has_route_day() & F.col("vehicle_type").isNotNull())
    for measure in measures:
        stops = stops.where(is_finite(F.col(measure)))
    return stops.withColumn("position", F.col("stop_id"))


def extract_valid_stops(
    lines: DataFrame, measures: Sequence[str] = ("weight",)
) -> DataFrame:
    """Return logged stops that have a route-day, a vehicle type and a parseable value for each measure."""
    return with_log_position(route_stops(lines, [*ROUTE_DAY_TYPE_KEY, *measures]))


def with_log_position(stops: DataFrame) -> DataFrame:
    """Add the ``position`` ordering column to parsed log records."""
    return stops.withColumn("position", log_position())


def aggregate_loads_by_type(
    stops: DataFrame,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
    also_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute the stop count, first ``position``, ``sums`` and ``maxima`` per route-day and vehicle type."""
    return stops.groupBy(*ROUTE_DAY_TYPE_KEY, *also_by).agg(
        F.count("*").alias("stops"), *_build_agg_exprs(sums, maxima)
    )


def combine_loads(
    loads: DataFrame, sums: Sequence[str], maxima: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates into one row per route-day. The result can itself be merged with others."""
    return loads.groupBy(*ROUTE_DAY).agg(
        F.min_by("vehicle_type", "position").alias("vehicle_type"),
        *_build_agg_exprs(["stops", *sums], maxima),
    )


def aggregate_route_days(
    stops: DataFrame,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
    null_on_overflow: bool = False,
) -> DataFrame:
    """Compute ``vehicle_type``, ``stops``, the first ``position``, ``sums`` and ``maxima`` per route-day.

    Aggregating a string column forces a sort aggregate. Pre-aggregating by vehicle type lets the stops
    go through a hash aggregate, so only about one row per route-day is sorted.

    Integers are summed exactly. A sum that overflows 64 bits fails the job with an error identifying
    the route-day, or becomes null if ``null_on_overflow`` is set.
    """
    bigint_cols = [
        name for name, dtype in stops.dtypes if name in sums and dtype == "bigint"
    ]
    widened = stops.withColumns(
        {name: F.col(name).cast("decimal(19,0)") for name in bigint_cols}
    )
    totals = combine_loads(aggregate_loads_by_type(widened, sums, maxima), sums, maxima)

    def cast_to_bigint(name: str) -> Column:
        total = F.col(name).try_cast("bigint")
        error_message = F.format_string(
            f"the {name} of route %s on %s add up to %s, beyond 64 bits",
            *ROUTE_DAY,
            name,
        )
        should_raise = (
            total.isNull() & F.col(name).isNotNull() & F.lit(not null_on_overflow)
        )
        return F.when(should_raise, F.raise_error(error_message)).otherwise(total)

    return totals.withColumns({name: cast_to_bigint(name) for name in bigint_cols})


def count_by_vehicle_type(stops: DataFrame) -> DataFrame:
    """Count the ``stops`` logged with each vehicle type and the ``route_days`` assigned to it."""
    return (
        _flag_other_vehicle_types(aggregate_loads_by_type(stops, []))
        .groupBy("vehicle_type")
        .agg(
            F.sum("stops").alias("stops"),
            F.count_if(~F.col("other")).alias("route_days"),
        )
    )


def find_mixed_vehicle_days(stops: DataFrame) -> DataFrame:
    """Return route-days with multiple vehicle types, with stop and weight totals for types other than the first."""
    loads = _flag_other_vehicle_types(aggregate_loads_by_type(stops, ["weight"]))
    route_days = loads.groupBy(*ROUTE_DAY).agg(
        F.min_by("vehicle_type", "position").alias("first_type"),
        F.count("*").alias("n_types"),
        F.sum("weight").alias("weight"),
        F.sum(F.when(F.col("other"), F.col("stops"))).alias("other_stops"),
        F.sum(F.when(F.col("other"), F.col("weight"))).alias("other_weight"),
    )
    return route_days.where(F.col("n_types") > 1)


def _flag_other_vehicle_types(loads: DataFrame) -> DataFrame:
    """Add ``other``, which is true when a load's vehicle type differs from its route-day's assigned type.

    The window runs over one pre-aggregated row per type, so its size does not grow with the stop count.
    """
    return loads.withColumn(
        "other",
        F.col("position") > F.min("position").over(Window.partitionBy(*ROUTE_DAY)),
    )


def _build_agg_exprs(sums: Sequence[str], maxima: Sequence[str]) -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
        F.min("position").alias("position"),
    ]
