"""Reconcile stop-level data with the reported route-day summaries."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstats.functions.keys import ROUTE_DAY, has_route_day
from haulstats.functions.values import as_number, is_finite
from haulstats.operators.execution import filter_parseable
from haulstats.operators.joins import join_lookup


def compute_source_coverage(
    history: DataFrame, log_stops: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return each route-day's row count per source and whether it has stops, a summary or both.

    The sources are unioned and counted in a single aggregation to avoid a join.
    """
    sources = {
        "history_stops": history,
        "log_stops": log_stops,
        "summary_rows": summary,
    }
    tagged_sources = (
        df.where(has_route_day()).select(*ROUTE_DAY, F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    counts = (
        reduce(DataFrame.unionByName, tagged_sources)
        .groupBy(*ROUTE_DAY)
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in sources))
    )
    status = (
        F.when(F.col("summary_rows") == 0, "no_summary")
        .when(F.col("history_stops") + F.col("log_stops") == 0, "no_stops")
        .otherwise("matched")
    )
    return counts.withColumn("status", status)


def find_weight_mismatches(
    stops: DataFrame, summary: DataFrame, tolerance_kg: float = 1.0
) -> DataFrame:
    """Return summary rows whose weight differs from the sum of their finite stop weights by over ``tolerance_kg``."""
    valid_stops = stops.where(has_route_day() & is_finite(F.col("weight")))
    totals = valid_stops.groupBy(*ROUTE_DAY).agg(F.sum("weight").alias("stop_weight"))
    reported = filter_parseable(
        summary, reported_weight=as_number(F.col("total_weight"))
    )
    weight_diff = F.round(F.col("reported_weight") - F.col("stop_weight"), 3)
    return (
        join_lookup(reported, totals, ROUTE_DAY)
        .select(
            "row_id",
            *ROUTE_DAY,
            "stop_weight",
            "reported_weight",
            weight_diff.alias("gap")
        )
        .where(F.abs("gap") > tolerance_kg)
    )
