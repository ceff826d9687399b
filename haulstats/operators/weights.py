"""Stop weight statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstats.functions.values import is_finite, month_of
from haulstats.operators.execution import with_sketch_shard

# (band name, inclusive lower bound, exclusive upper bound), with bounds in kilograms.
WEIGHT_BANDS = (
    ("<50", float("-inf"), 50.0),
    ("<300", 50.0, 300.0),
    (">300", 300.0, float("inf")),
)
UNKNOWN_BAND = "unknown"
MIX_SHARE_BANDS = {"light": "<50", "medium": "<300", "heavy": ">300"}
STATISTICS_SCHEMA = "weight_group string, n bigint, total_weight double, mean_weight double, min_weight double, max_weight double"

# A KLL sketch of this size has a rank error under 0.04% at 99% confidence. 0.1% is seven standard errors.
_QUANTILE_SKETCH_SIZE = 8192


def has_weight_group() -> Column:
    """Return a predicate matching stops with a non-empty weight group."""
    return F.col("weight_group") != ""


def weight_statistics(
    stops: DataFrame, group_by: Sequence[Column | str] = ("weight_group",)
) -> DataFrame:
    """Compute the count, sum, mean, minimum and maximum of weight per group."""
    return stops.groupBy(*group_by).agg(
        F.count("*").alias("n"),
        F.sum("weight").alias("total_weight"),
        F.avg("weight").alias("mean_weight"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
    )


def with_sum_count_extremes(statistics: DataFrame) -> DataFrame:
    """Add the least and greatest of each group's total weight and count, to match legacy reports."""
    return statistics.withColumns(
        {
            "least_sum_count": F.least("total_weight", "n"),
            "greatest_sum_count": F.greatest("total_weight", "n"),
        }
    )


def build_statistics_cube(stops: DataFrame) -> DataFrame:
    """Build a cube of weight statistics over weight group, vehicle type and month.

    ``rolled_up`` is the grouping id bitmask, with 4, 2 and 1 set when the respective dimension is rolled up.
    Pre-aggregating by day avoids expanding every stop into eight rows and validating dates per stop.
    """
    daily_stats = weight_statistics(
        stops, ["weight_group", "vehicle_type", "stop_date"]
    )
    dimensions = ["weight_group", "vehicle_type", "month"]
    cube = (
        daily_stats.withColumn("month", month_of(F.col("stop_date")))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("n").alias("n"),
            F.sum("total_weight").alias("total_weight"),
            (F.sum("total_weight") / F.sum("n")).alias("mean_weight"),
            F.min("min_weight").alias("min_weight"),
            F.max("max_weight").alias("max_weight"),
        )
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "n",
        "total_weight",
        "mean_weight",
        "min_weight",
        "max_weight"
    )


def weight_band(
    weight: Column, bands: Sequence[tuple[str, float, float]] = WEIGHT_BANDS
) -> Column:
    """Return the band containing ``weight``, using a single CASE WHEN expression to avoid a range join."""
    band = F.when(~is_finite(weight), UNKNOWN_BAND)
    for name, lower_bound, upper_bound in bands:
        band = band.when((weight >= lower_bound) & (weight < upper_bound), name)
    return band.otherwise(UNKNOWN_BAND)


def audit_bands(
    stops: DataFrame, bands: Sequence[tuple[str, float, float]] = WEIGHT_BANDS
) -> DataFrame:
    """Compute the distribution of actual weight bands within each logged weight group."""
    grouped = stops.groupBy(
        "weight_group", weight_band(F.col("weight"), bands).alias("band")
    )
    return grouped.agg(F.count("*").alias("n")).withColumns(
        {
            "share": F.col("n") / F.sum("n").over(Window.partitionBy("weight_group")),
            "agrees": F.col("weight_group") == F.col("band"),
        }
    )


def approximate_quantiles(
    stops: DataFrame, group_by: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Return one row per group and quantile, with an observed weight whose rank error is within 0.1%."""
    partial_sketches = (
        with_sketch_shard(stops.select(*group_by, "weight"))
        .groupBy(*group_by, "shard")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("weight", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    estimates = partial_sketches.groupBy(*group_by).agg(
        F.sum("n").alias("n"),
        F.kll_sketch_get_quantile_double(merged, F.lit(list(quantiles))).alias(
            "weight"
        ),
    )
    quantile_weights = F.arrays_zip(F.lit(list(quantiles)).alias("quantile"), "weight")
    return estimates.select(*group_by, "n", F.inline(quantile_weights)).select(
        *group_by, "quantile", "n", "weight"
    )


def compute_weight_mixes(stops: DataFrame, min_stops: int) -> DataFrame:
    """Compute shares of ``light``, ``medium`` and ``heavy`` stops per route with at least ``min_stops`` such stops."""
    group = F.col("weight_group")
    shares = [
        (F.count_if(group == band) / F.count("*")).alias(name)
        for name, band in MIX_SHARE_BANDS.items()
    ]
    return (
        stops.where(F.col("route").isNotNull() & group.isin(*MIX_SHARE_BANDS.values()))
        .groupBy("route")
        .agg(F.count("*").alias("n"), *shares)
        .where(F.col("n") >= min_stops)
        .drop("n")
    )
