"""Route-days: their totals, their vehicle types, and how they meet the route summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.keys import ROUTE_DAY, folder_name, has_route_day, route_day_id
from haulstats.functions.values import finite_or_null, is_finite
from haulstats.operators import route_history
from haulstats.operators.costs import allocate_costs
from haulstats.operators.reconciliation import (
    compute_source_coverage,
    find_weight_mismatches,
)
from haulstats.operators.route_days import (
    ROUTE_DAY_TYPE_KEY,
    history_stops,
    extract_valid_stops,
    find_mixed_vehicle_days,
    aggregate_route_days,
    count_by_vehicle_type,
)
from haulstats.operators.stop_log import route_stops
from haulstats.operators.summary import LABELS, parse_label
from haulstats.plans.inputs import LOAD_COLUMNS, read_summaries_with_loads
from haulstats.sources.tables import read_table
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import output_folder

SLICE_SCHEMA = "route string, stop_date string, vehicle_type string, id string, weight double, slice string"


def route_day_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the history by route-day and write the vehicle type, stop count, weight and parcels."""
    stops = history_stops(read_table(spark, data_dir, "stop_history")).withColumn(
        "weight", finite_or_null(F.col("weight"))
    )
    totals = aggregate_route_days(stops, ["weight", "parcels"]).drop("position")
    return output_folder(spark, output_dir, "route-days").write_table(totals)


def route_day_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log by route-day, returning the first stop's vehicle type and the total weight."""
    stops = extract_valid_stops(read_table(spark, data_dir, "stop_log"), ["weight"])
    return aggregate_route_days(stops, ["weight"]).select(*ROUTE_DAY_TYPE_KEY, "weight")


def route_day_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log by route-day, returning the first stop's vehicle type and the total parcel count.

    ``parcels`` is null when the total overflows a 64-bit integer.
    """
    stops = extract_valid_stops(read_table(spark, data_dir, "stop_log"), ["parcels"])
    return aggregate_route_days(stops, ["parcels"], null_on_overflow=True).select(
        *ROUTE_DAY_TYPE_KEY, "parcels"
    )


def stop_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vehicle types of the log's stops."""
    return (
        extract_valid_stops(read_table(spark, data_dir, "stop_log"))
        .select("vehicle_type")
        .distinct()
    )


def route_day_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vehicle types assigned to at least one route-day in the log."""
    return route_day_weight(spark, data_dir).select("vehicle_type").distinct()


def vehicle_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stops and route-days per vehicle type in the log. Types with no route-days get no model."""
    return count_by_vehicle_type(
        extract_valid_stops(read_table(spark, data_dir, "stop_log"))
    )


def vehicle_slices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log's route-day weights partitioned by vehicle type and return the written rows.

    The data files retain the vehicle type column, so each partition can be read independently.
    """
    weights = route_day_weight(spark, data_dir).select(
        *ROUTE_DAY_TYPE_KEY,
        route_day_id().alias("id"),
        "weight",
        folder_name(F.col("vehicle_type")).alias("slice")
    )
    return (
        output_folder(spark, output_dir, "slices")
        .write_table(weights, partition_by=["slice"])
        .drop("slice")
    )


def read_vehicle_slice(
    spark: SparkSession, slices_dir: str, vehicle_type: str
) -> DataFrame:
    """Read one vehicle type's route-days from the ``vehicle_slices`` output, using partition pruning."""
    slices = Folder(spark, slices_dir).read_table(SLICE_SCHEMA)
    return slices.where(F.col("slice") == folder_name(F.lit(vehicle_type))).drop(
        "slice"
    )


def route_day_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each summary row's typed labels to the load totals of its route-day."""
    labels = [parse_label(name).alias(name) for name in LABELS]
    return read_summaries_with_loads(spark, data_dir).select(
        "row_id", *ROUTE_DAY_TYPE_KEY, *LOAD_COLUMNS, *labels
    )


def route_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join coverage per route-day, flagging stops without a summary and summaries without stops."""
    return compute_source_coverage(
        read_table(spark, data_dir, "stop_history"),
        route_stops(read_table(spark, data_dir, "stop_log"), required=ROUTE_DAY),
        read_table(spark, data_dir, "route_summary"),
    )


def weight_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summary rows whose weight differs by over 1 kg from their stop total, including late-arriving stops."""
    columns = [*ROUTE_DAY, "weight"]
    history = read_table(spark, data_dir, "stop_history").select(*columns)
    log_stops = route_stops(
        read_table(spark, data_dir, "stop_log"), required=columns
    ).select(*columns)
    return find_weight_mismatches(
        history.unionByName(log_stops), read_table(spark, data_dir, "route_summary")
    )


def mixed_vehicle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route-days with multiple vehicle types and report the weight attributed to the wrong type."""
    return find_mixed_vehicle_days(
        history_stops(read_table(spark, data_dir, "stop_history"), ["weight"])
    )


def route_rolling_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's daily weight, rolling seven-day load and gaps between service dates."""
    history = read_table(spark, data_dir, "stop_history")
    return route_history.compute_rolling_load(
        history.where(has_route_day() & is_finite(F.col("weight")))
    )


def route_vehicle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's vehicle type assignments as validity periods with start and end dates."""
    return route_history.build_vehicle_periods(
        aggregate_route_days(
            history_stops(read_table(spark, data_dir, "stop_history")), []
        )
    )


def stop_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each route-day's cost to its stops in proportion to their weight."""
    return allocate_costs(
        read_table(spark, data_dir, "stop_history"),
        read_table(spark, data_dir, "route_summary"),
    )


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct routes and route-days per vehicle type, by month and overall."""
    sketches = route_history.build_monthly_route_sketches(
        history_stops(read_table(spark, data_dir, "stop_history"))
    )
    return route_history.estimate_distinct_routes(
        output_folder(spark, output_dir, "route-sketches").write_table(sketches)
    )
