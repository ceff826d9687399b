"""Time-series metrics and change history for routes.

Window functions run over daily aggregates rather than stops, so each window partition is bounded
by the number of days, regardless of a route's stop volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstats.functions.keys import ROUTE_DAY
from haulstats.functions.values import as_date, month_of
from haulstats.operators.execution import filter_parseable, with_sketch_shard

ALL_MONTHS = "all"

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def compute_rolling_load(stops: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute daily weight, rolling totals and days since the previous service date, per route and valid date."""
    daily = _with_service_date(
        stops.groupBy(*ROUTE_DAY).agg(F.sum("weight").alias("weight"))
    )
    route_window = Window.partitionBy("route").orderBy("day")
    rolling_window = route_window.rangeBetween(1 - window_days, 0)
    return daily.withColumn("day", F.unix_date("service_date")).select(
        "route",
        "service_date",
        "weight",
        F.sum("weight").over(rolling_window).alias(f"weight_{window_days}d"),
        F.count("*").over(rolling_window).cast("int").alias(f"days_{window_days}d"),
        (F.col("day") - F.lag("day").over(route_window)).alias("days_since_previous"),
    )


def build_vehicle_periods(route_days: DataFrame) -> DataFrame:
    """Merge each route's consecutive service days with the same vehicle type into periods. ``valid_to`` is exclusive."""
    route_window = Window.partitionBy("route").orderBy("service_date")
    service_days = _with_service_date(route_days).withColumns(
        {
            "previous_type": F.lag("vehicle_type").over(route_window),
            "days_before": F.row_number().over(route_window) - 1,
            "all_days": F.count("*").over(Window.partitionBy("route")),
        }
    )
    changes = service_days.where(
        ~F.col("vehicle_type").eqNullSafe(F.col("previous_type"))
    )
    days_before_next = F.coalesce(F.lead("days_before").over(route_window), "all_days")
    return changes.select(
        "route",
        F.col("service_date").alias("valid_from"),
        F.lead("service_date").over(route_window).alias("valid_to"),
        "vehicle_type",
        (days_before_next - F.col("days_before")).alias("route_days"),
    )


def build_monthly_route_sketches(stops: DataFrame) -> DataFrame:
    """Build exact stop counts and HyperLogLog sketches of routes and route-days per vehicle type and month."""
    dated_stops = filter_parseable(stops, month=month_of(F.col("stop_date")))
    # Hash the inputs because sketches ignore empty strings.
    partial_sketches = (
        with_sketch_shard(dated_stops.select("vehicle_type", "month", *ROUTE_DAY))
        .groupBy("vehicle_type", "month", "shard")
        .agg(
            F.count("*").alias("stops"),
            F.hll_sketch_agg(F.xxhash64("route"), _SKETCH_PRECISION).alias(
                "route_sketch"
            ),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_DAY), _SKETCH_PRECISION).alias(
                "route_day_sketch"
            ),
        )
    )
    return _merge_sketches(partial_sketches)


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``routes`` and ``route_days`` per month and across all months, using only the sketches."""
    return _merge_sketches(
        sketches.withColumn("month", F.explode(F.array("month", F.lit(ALL_MONTHS))))
    ).select(
        "vehicle_type",
        "month",
        "stops",
        F.hll_sketch_estimate("route_sketch").alias("routes"),
        F.hll_sketch_estimate("route_day_sketch").alias("route_days"),
    )


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    union_aggs = [
        F.hll_union_agg(name).alias(name)
        for name in ("route_sketch", "route_day_sketch")
    ]
    return sketches.groupBy("vehicle_type", "month").agg(
        F.sum("stops").alias("stops"), *union_aggs
    )


def _with_service_date(route_days: DataFrame) -> DataFrame:
    return filter_parseable(route_days, service_date=as_date(F.col("stop_date")))
