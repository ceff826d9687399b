"""Restartable pipeline that builds all outputs from the raw log and summary.

Each output is committed by an atomic rename, so any output that exists is complete. A restart in the same
folder builds only the missing outputs; the ``manifest`` is written last. Changed inputs are rejected and
require a new folder.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.keys import ROUTE_DAY
from haulstats.models.elastic_net import fit
from haulstats.models.points import DURATION, build_training_points
from haulstats.operators.route_days import with_log_position, aggregate_route_days
from haulstats.operators.stop_log import record_count, route_reading, weight_stops
from haulstats.operators.summary import key_by_route_day_id
from haulstats.operators.weights import weight_statistics
from haulstats.plans.ingest import QUARANTINE_SCHEMA, STOP_SCHEMA
from haulstats.sources.exports import read_csv, write_csv
from haulstats.sources.summary_files import (
    broken_rows,
    read_summary_csv,
    filter_valid_rows,
)
from haulstats.sources.tables import read_table
from haulstats.sources.text_files import read_numbered_lines
from haulstats.storage.checked_table import ValidatedTable
from haulstats.storage.fingerprints import verify_input_fingerprint
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import output_folder


class RecordCountMismatchError(RuntimeError):
    """Raised when the number of stored stops and rejects does not match the log's record count."""


def refresh(log: DataFrame, summary: DataFrame, folder: Folder) -> DataFrame:
    """Build any outputs missing from ``folder`` and return the manifest of row counts per output."""
    verify_input_fingerprint(
        folder / "_inputs" / "log", log.drop("received_at"), "the stop log"
    )
    verify_input_fingerprint(
        folder / "_inputs" / "summary", summary.drop("received_at"), "the route summary"
    )
    stops_table = ValidatedTable(
        folder / "stops", STOP_SCHEMA, folder / "rejects", QUARANTINE_SCHEMA
    )
    stops_table.append(route_reading(log, optional=["parcels"]))
    outputs = {"stops": stops_table.accepted(), "rejects": stops_table.quarantine()}
    if not (folder / "manifest").exists():
        _reconcile_record_counts(log, outputs["stops"], outputs["rejects"])

    def write_output(name: str, df: DataFrame) -> DataFrame:
        outputs[name] = (folder / name).write_table_once(df)
        return outputs[name]

    route_days = write_output(
        "route_days",
        aggregate_route_days(with_log_position(outputs["stops"]), ["weight"]).drop(
            "position"
        ),
    )
    features = route_days.withColumnRenamed(DURATION.measure, "feature")
    write_output(
        "models",
        fit(
            write_output(
                "points", build_training_points(features, summary, DURATION.label)
            )
        ),
    )
    write_output("weight_stats", weight_statistics(weight_stops(log)))

    export = key_by_route_day_id(summary)
    if not (folder / "summary_export").exists():
        write_csv(export, folder / "summary_export")
    outputs["summary_export"] = read_csv(folder / "summary_export", export.schema)

    counts = [
        df.agg(F.lit(name).alias("output"), F.count("*").alias("n_rows"))
        for name, df in outputs.items()
    ]
    return write_output("manifest", reduce(DataFrame.unionByName, counts))


def refresh_from_files(
    spark: SparkSession, log_path: str, summary_path: str, output_dir: str
) -> DataFrame:
    """Write stops, statistics, duration models and the export from log text files and a summary CSV file.

    Malformed CSV rows are quarantined in ``broken_summary_rows``.
    """
    folder = Folder(spark, output_dir)
    summary = read_summary_csv(spark, summary_path, [*ROUTE_DAY, "total_time"])
    verify_input_fingerprint(
        folder / "_inputs" / "summary_file", summary.drop("received_at"), summary_path
    )
    (folder / "broken_summary_rows").write_table_once(broken_rows(summary))
    return refresh(
        read_numbered_lines(spark, log_path), filter_valid_rows(summary), folder
    )


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write stops, rejects, route-days, points, models, statistics and the export in one restartable run."""
    log = read_table(spark, data_dir, "stop_log")
    summary = read_table(spark, data_dir, "route_summary")
    return refresh(log, summary, output_folder(spark, output_dir, "refresh"))


def _reconcile_record_counts(
    log: DataFrame, stops: DataFrame, rejects: DataFrame
) -> None:
    """Count the log's records without parsing them, and raise if the stored row count differs."""
    input_counts = log.select(
        record_count(F.col("line")).alias("read"), F.lit(0).alias("stored")
    )
    output_counts = [df.select(F.lit(0), F.lit(1)) for df in (stops, rejects)]
    n_read, n_stored = (
        reduce(DataFrame.union, output_counts, input_counts)
        .agg(F.sum("read"), F.sum("stored"))
        .first()
    )
    if n_read != n_stored:
        raise RecordCountMismatchError(
            f"the log has {n_read} records, but stops and rejects hold {n_stored}"
        )
