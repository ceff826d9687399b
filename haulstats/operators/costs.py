"""Allocate costs to stops and rank routes by cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstats.functions.keys import ROUTE_DAY, has_route_day, salt_bucket
from haulstats.functions.values import as_number, is_finite, month_of
from haulstats.operators.execution import filter_parseable
from haulstats.operators.joins import join_lookup
from haulstats.operators.ranking import top_k_per_group
from haulstats.operators.summary import get_latest_valid_values

_SALTED_KEY = (*ROUTE_DAY, "salt")
_UNSALTED = -1
_SKEW_PARTITION_FRACTION = 0.1


def allocate_costs(history: DataFrame, summary: DataFrame) -> DataFrame:
    """Allocate each route-day's cost to its positive-weight stops, in proportion to their weight.

    Deduplication, the weight sum and the cost join share one shuffle and sort of the stops. That would put a
    hub's entire route-day in one task, so skewed route-days are deduplicated and salted first, and the route-day's
    total weight is joined to each salt bucket along with the cost. Other route-days use a single bucket.
    """
    weight = F.col("weight")
    stops = history.where(has_route_day() & is_finite(weight) & (weight > 0)).select(
        "stop_id", *ROUTE_DAY, "weight"
    )
    skewed_keys = F.broadcast(_find_skewed_route_days(stops))
    salted = (
        join_lookup(stops, skewed_keys, ROUTE_DAY, "left_semi")
        .distinct()
        .withColumn("salt", salt_bucket("stop_id"))
    )
    unsalted = join_lookup(stops, skewed_keys, ROUTE_DAY, "left_anti").withColumn(
        "salt", F.lit(_UNSALTED)
    )
    cost_lookup = (
        salted.groupBy(*_SALTED_KEY)
        .agg(
            F.sum(F.sum(weight))
            .over(Window.partitionBy(*ROUTE_DAY))
            .alias("large_day_weight")
        )
        .join(
            get_latest_valid_values(summary, cost=as_number(F.col("total_cost"))),
            list(ROUTE_DAY),
            "full",
        )
        .fillna({"salt": _UNSALTED})
    )
    deduplicated = _deduplicate_with_group_weight(unsalted.unionByName(salted))
    share = weight / F.coalesce("large_day_weight", "part_weight")
    return deduplicated.join(cost_lookup, list(_SALTED_KEY), "left").select(
        "stop_id",
        *ROUTE_DAY,
        share.alias("share"),
        (share * F.col("cost")).alias("allocated_cost")
    )


def rank_routes_by_cost(summary: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` most expensive routes per month, with their cost per kilometre."""
    route_days = get_latest_valid_values(
        summary,
        cost=as_number(F.col("total_cost")),
        km=as_number(F.col("total_distance")),
    )
    monthly_totals = (
        filter_parseable(route_days, month=month_of(F.col("stop_date")))
        .groupBy("month", "route")
        .agg(
            F.count("*").alias("route_days"),
            F.round(F.sum("cost"), 2).alias("cost"),
            F.sum("km").alias("km"),
        )
    )
    cost_per_km = F.when(F.col("km") > 0, F.col("cost") / F.col("km"))
    return top_k_per_group(
        monthly_totals, ["month"], [F.desc("cost"), "route"], top_k
    ).select(
        "month",
        "place",
        "route",
        "route_days",
        "cost",
        cost_per_km.alias("cost_per_km"),
    )


def _find_skewed_route_days(stops: DataFrame) -> DataFrame:
    """Return route-days whose row count, including duplicates, exceeds 10% of an average shuffle partition.

    Regardless of input size, fewer than ten route-days per partition can exceed this threshold.
    """
    counts = stops.groupBy(*ROUTE_DAY).count()
    avg_partition_rows = counts.agg(
        F.sum("count") / _num_shuffle_partitions(stops)
    ).scalar()
    return counts.where(
        F.col("count") > avg_partition_rows * _SKEW_PARTITION_FRACTION
    ).select(*ROUTE_DAY)


def _deduplicate_with_group_weight(stops: DataFrame) -> DataFrame:
    """Deduplicate stops and add the total weight per salted key, avoiding the extra shuffle of ``distinct``."""
    window = Window.partitionBy(*_SALTED_KEY)
    # Floating-point sums depend on order, so sum the weights in the order ``distinct`` would produce.
    partition_id = F.pmod(
        F.hash("stop_id", *ROUTE_DAY, "weight"), F.lit(_num_shuffle_partitions(stops))
    )
    ordered_window = window.orderBy(partition_id, "stop_id", "weight")
    # Duplicates share a rank, which equals the row number of the first occurrence.
    flagged = stops.withColumn(
        "is_first", F.row_number().over(ordered_window) == F.rank().over(ordered_window)
    )
    return (
        flagged.where("is_first")
        .drop("is_first")
        .withColumn("part_weight", F.sum("weight").over(window))
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions for ``df`` before adaptive query execution coalesces them."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
