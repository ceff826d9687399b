"""Jobs on the route summary alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.keys import ROUTE_DAY, has_route_day
from haulstats.functions.status import is_valid
from haulstats.operators.costs import rank_routes_by_cost
from haulstats.operators.summary import (
    CSV_HEADERS,
    find_key_conflicts,
    parse_csv_lines,
    key_by_route_day_id,
    with_typed_labels,
)
from haulstats.sources.exports import read_csv, write_csv
from haulstats.sources.summary_files import (
    broken_rows,
    read_summary_csv,
    filter_valid_rows,
)
from haulstats.sources.tables import read_table
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import output_folder


def summary_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the correction files into one DataFrame, using each file's own header."""
    return parse_csv_lines(
        read_table(spark, data_dir, "summary_lines").drop("received_at")
    )


def scan_summary_files(spark: SparkSession, summary_path: str) -> DataFrame:
    """Read a folder of summary CSV files, using each file's own header and flagging malformed rows."""
    summary = read_summary_csv(spark, summary_path, required=())
    return summary.select(
        F.col("row_id").alias("line_id"), "file_name", *CSV_HEADERS, "broken_line"
    )


def summary_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the summary with typed labels, and quarantine the raw values of rows with unparseable labels.

    With ``strict``, an invalid duration fails the job and nothing is written.
    """
    folder = output_folder(spark, output_dir, "summary-labels")
    typed_summary = with_typed_labels(
        read_table(spark, data_dir, "route_summary"), strict
    )
    labels = typed_summary.withColumn("raw", F.when(~is_valid(), F.col("raw")))
    with folder.building() as staging:
        invalid_rows = (staging / "labels").write_table(labels).where(~is_valid())
        (staging / "quarantine").write_table(
            invalid_rows.select("row_id", "route", "stop_date", "status", "raw.*")
        )
    return (folder / "labels").read_table(labels.schema).drop("raw", "status")


def summary_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate route-day IDs in the summary, which would cause join fan-out or incorrect matches."""
    return find_key_conflicts(read_table(spark, data_dir, "route_summary"))


def export_summary(
    summary: DataFrame, folder: Folder, malformed_rows: DataFrame | None = None
) -> DataFrame:
    """Write weight, cost and route-day ID as headerless CSV files and return the written rows.

    Rows missing a route or date are quarantined in the Parquet table ``_set_aside/rows`` inside ``folder``,
    and ``malformed_rows`` in ``_set_aside/broken_rows``. Both are hidden from readers of the CSV files.
    Fails without making changes if ``folder`` exists.
    """
    export = key_by_route_day_id(summary)
    with folder.building() as staging:
        write_csv(export, staging)
        (staging / "_set_aside" / "rows").write_table(summary.where(~has_route_day()))
        if malformed_rows is not None:
            (staging / "_set_aside" / "broken_rows").write_table(malformed_rows)
    return read_csv(folder, export.schema)


def export_summary_file(
    spark: SparkSession, summary_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Re-key a summary CSV file by route-day ID and export its weight and cost as CSV."""
    folder = Folder(spark, output_dir).require_absent()
    summary = read_summary_csv(
        spark, summary_path, [*ROUTE_DAY, "total_weight", "total_cost"], strict
    )
    return export_summary(filter_valid_rows(summary), folder, broken_rows(summary))


def summary_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-key the summary by route-day ID and export its weight and cost as CSV."""
    summary = read_table(spark, data_dir, "route_summary")
    return export_summary(summary, output_folder(spark, output_dir, "summary-export"))


def costliest_routes(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each month's top routes by total cost, with their cost per kilometre."""
    return rank_routes_by_cost(read_table(spark, data_dir, "route_summary"), top)
