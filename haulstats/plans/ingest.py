"""Ingest the raw stop log into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.keys import ROUTE_DAY, route_day_id
from haulstats.functions.status import is_valid
from haulstats.operators.cleaning import checked_stops, normalize_vehicle_types
from haulstats.operators.repair import repair_records
from haulstats.operators.stop_log import route_reading, route_stops, weight_reading
from haulstats.sources.tables import read_table
from haulstats.sources.text_files import read_numbered_lines
from haulstats.storage.checked_table import ValidatedTable
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import output_folder, temporary_table

RECORD_KEY_SCHEMA = "line_id bigint, record_no int"
STOP_SCHEMA = f"{RECORD_KEY_SCHEMA}, route string, stop_date string, vehicle_type string, weight double, parcels bigint"
WEIGHT_STOP_SCHEMA = (
    f"{RECORD_KEY_SCHEMA}, weight_group string, weight double, defaulted boolean"
)
QUARANTINE_SCHEMA = (
    f"{RECORD_KEY_SCHEMA}, file_name string, status string, record string"
)
SOURCE_SCHEMA = "origin string, source_id bigint, record_no int"
CLEAN_STOP_SCHEMA = (
    f"{SOURCE_SCHEMA}, route string, service_date date, vehicle_type string, weight double, parcels bigint, "
    "weight_group string"
)
UNCLEAN_STOP_SCHEMA = (
    f"{SOURCE_SCHEMA}, copies bigint, status string, record string, typed struct<route string, stop_date string, "
    "vehicle_type string, weight double, parcels bigint, weight_group string>"
)

_REPAIR_BATCH = "repair-"


def stop_table(folder: Folder, schema: str = STOP_SCHEMA) -> ValidatedTable:
    """Return a ``ValidatedTable`` backed by the ``stops`` and ``quarantine`` tables in ``folder``."""
    return ValidatedTable(
        folder / "stops", schema, folder / "quarantine", QUARANTINE_SCHEMA
    )


def load_route_stops(
    log: DataFrame, folder: Folder, strict: bool = False
) -> ValidatedTable:
    """Write stops parsed by ``route_reading`` to a new folder, quarantining invalid records with a reason.

    With ``strict``, a malformed record or an unparseable weight fails the job and nothing is written.
    """
    with folder.building() as staging:
        stop_table(staging).append(
            route_reading(log, optional=["parcels"], strict=strict)
        )
    return stop_table(folder)


def load_weight_stops(
    log: DataFrame, folder: Folder, strict: bool = False
) -> ValidatedTable:
    """Write ``weight_reading`` records to a new folder, quarantining any that are malformed or lack a weight group."""
    with folder.building() as staging:
        stop_table(staging, WEIGHT_STOP_SCHEMA).append(weight_reading(log, strict))
    return stop_table(folder, WEIGHT_STOP_SCHEMA)


def ingest_log_files(
    spark: SparkSession, log_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load stop log text files into a typed stops table and a quarantine table."""
    folder = Folder(spark, output_dir).require_absent()
    return load_route_stops(
        read_numbered_lines(spark, log_path), folder, strict
    ).accepted()


def add_repaired_stops(table: ValidatedTable, log: DataFrame) -> None:
    """Repair quarantined records and append the recovered stops, skipping records that were already repaired."""
    already_repaired = table.accepted(with_batch=True).where(
        F.col("batch").startswith(_REPAIR_BATCH)
    )
    pending = table.quarantine().join(
        already_repaired, ["line_id", "record_no"], "left_anti"
    )
    table.append(
        repair_records(pending, log).where(is_valid()),
        f"{_REPAIR_BATCH}{len(table.batches())}",
    )


def ingest_route_stops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the log's valid stops to a typed table and quarantine all other records with a rejection reason."""
    log = read_table(spark, data_dir, "stop_log")
    return load_route_stops(
        log, output_folder(spark, output_dir, "route-stops"), strict
    ).accepted()


def ingest_weight_stops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each record's weight group and weight, flagging weights that defaulted to zero."""
    log = read_table(spark, data_dir, "stop_log")
    return load_weight_stops(
        log, output_folder(spark, output_dir, "weight-stops"), strict
    ).accepted()


def record_validity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid records, partitioned by rejection reason, so that upstream producers can fix them."""
    rejected = route_reading(read_table(spark, data_dir, "stop_log")).where(~is_valid())
    report = rejected.select("line_id", "record_no", "file_name", "status", "record")
    return output_folder(spark, output_dir, "quarantine").write_table(
        report, partition_by=["status"]
    )


def quarantine_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append stops recovered from the quarantine and return all loaded stops with a ``repaired`` flag.

    ``output_dir`` is where ``ingest_route_stops`` loaded this log. If the folder is new, the log is ingested first.
    """
    log = read_table(spark, data_dir, "stop_log")
    folder = output_folder(spark, output_dir, "route-stops")
    table = (
        stop_table(folder)
        if stop_table(folder).batches()
        else load_route_stops(log, folder)
    )
    add_repaired_stops(table, log)
    stops = table.accepted(with_batch=True)
    return stops.withColumn("repaired", F.col("batch").startswith(_REPAIR_BATCH)).drop(
        "batch"
    )


def clean_stop_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stop history and stop log to a single deduplicated, normalized stops table.

    Routes are stripped of surrounding whitespace and leading zeros, dates are parsed, and vehicle types that
    differ only in case or Unicode form are normalized to their most frequent spelling. Rejected records are
    written to ``set_aside`` with a rejection reason.
    """

    def get_table(root: Folder) -> ValidatedTable:
        return ValidatedTable(
            root / "stops", CLEAN_STOP_SCHEMA, root / "set_aside", UNCLEAN_STOP_SCHEMA
        )

    folder = output_folder(spark, output_dir, "clean-stops")
    history = read_table(spark, data_dir, "stop_history")
    log = read_table(spark, data_dir, "stop_log")
    with folder.building() as staging, temporary_table(
        checked_stops(history, log), "checked-stops"
    ) as stops:
        get_table(staging).append(normalize_vehicle_types(stops))
    return get_table(folder).accepted()


def keyed_stop_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route-day id, date and date string length for every record that has a route-day key."""
    return route_stops(
        read_table(spark, data_dir, "stop_log"), required=ROUTE_DAY
    ).select(
        "line_id",
        "record_no",
        route_day_id().alias("id"),
        "stop_date",
        F.length("stop_date").alias("date_length"),
    )
