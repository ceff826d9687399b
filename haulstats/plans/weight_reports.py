"""Stop weight reports built from the raw log and the stop history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.values import is_finite
from haulstats.operators import weights
from haulstats.operators.ranking import exact_percentiles, top_k_per_group
from haulstats.operators.stop_log import (
    reject_grouping_columns,
    weight_reading,
    weight_stops,
)
from haulstats.plans.ingest import QUARANTINE_SCHEMA
from haulstats.sources.exports import read_report, write_report
from haulstats.sources.tables import read_table
from haulstats.sources.text_files import read_numbered_lines
from haulstats.storage.checked_table import ValidatedTable
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import output_folder

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def summarize_weights(
    log: DataFrame, folder: Folder, strict: bool = False
) -> DataFrame:
    """Write ``statistics`` per weight group and a ``quarantine`` table of invalid records to a new folder.

    With ``strict``, a malformed record fails the job and nothing is written.
    """

    def get_statistics_table(root: Folder) -> ValidatedTable:
        return ValidatedTable(
            root / "statistics",
            weights.STATISTICS_SCHEMA,
            root / "quarantine",
            QUARANTINE_SCHEMA,
        )

    statistics = weights.weight_statistics(
        weight_reading(log, strict), ["weight_group", *reject_grouping_columns()]
    )
    with folder.building() as staging:
        get_statistics_table(staging).append(statistics)
    return weights.with_sum_count_extremes(get_statistics_table(folder).accepted())


def weight_stats_from_files(
    spark: SparkSession, log_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Compute weight statistics per weight group from stop log text files."""
    folder = Folder(spark, output_dir).require_absent()
    return summarize_weights(read_numbered_lines(spark, log_path), folder, strict)


def weight_group_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute the count, sum, mean, minimum and maximum of the logged weights per weight group."""
    log = read_table(spark, data_dir, "stop_log")
    return summarize_weights(log, output_folder(spark, output_dir, "weights"), strict)


def weight_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the total weight per weight group as a text report and return the exported rows."""
    folder = output_folder(spark, output_dir, "weight-report")
    statistics = weights.weight_statistics(
        weight_stops(read_table(spark, data_dir, "stop_log"))
    )
    write_report(statistics, "weight_group", "total_weight", folder)
    return read_report(folder, "weight_group", "total_weight")


def weight_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each manually entered weight group matches the band derived from the stop's weight."""
    return weights.audit_bands(
        read_table(spark, data_dir, "stop_history").where(weights.has_weight_group())
    )


def weight_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight statistics by weight group, vehicle type and month, including all subtotals."""
    return weights.build_statistics_cube(_read_finite_weight_history(spark, data_dir))


def weight_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of weight for each weight group."""
    stops = _read_finite_weight_history(spark, data_dir).where(
        weights.has_weight_group()
    )
    return exact_percentiles(stops, ["weight_group"], "weight", PERCENTILES)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weight quantiles per vehicle type and weight group in a single pass using compact sketches."""
    stops = (
        _read_finite_weight_history(spark, data_dir)
        .where(weights.has_weight_group())
        .dropna(subset="vehicle_type")
    )
    return weights.approximate_quantiles(
        stops, ["vehicle_type", "weight_group"], QUANTILES
    )


def heaviest_stops(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the heaviest stops per route to help identify mistyped weights."""
    stops = (
        _read_finite_weight_history(spark, data_dir)
        .dropna(subset="route")
        .select("route", "stop_id", "stop_date", "weight")
    )
    ranked = top_k_per_group(
        stops, ["route"], [F.desc("weight"), "stop_id"], top, drop_copies=True
    )
    return ranked.select("route", "place", "stop_id", "stop_date", "weight")


def _read_finite_weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_history").where(is_finite(F.col("weight")))
