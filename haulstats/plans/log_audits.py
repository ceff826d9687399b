"""Data quality audits of the raw stop log: records, keys, duplicates and differences between parse modes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.status import is_valid
from haulstats.operators.log_quality import (
    compare_parse_modes,
    deduplicate_lines,
    profile_keys,
)
from haulstats.operators.stop_log import (
    LOG_KEYS,
    route_reading,
    split_records,
    weight_stops,
)
from haulstats.sources.tables import read_table
from haulstats.storage.scratch import output_folder


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the log into raw text records, each with its line ID and position in the line."""
    return split_records(read_table(spark, data_dir, "stop_log")).select(
        "line_id", "record_no", "record"
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all known fields from well-formed records. Missing or unparseable values are null."""
    records = route_reading(
        read_table(spark, data_dir, "stop_log"), required=(), optional=list(LOG_KEYS)
    )
    return records.where(is_valid()).select("line_id", "record_no", *LOG_KEYS)


def preview_stops(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` log records parsed in weight mode, in deterministic order.

    The first lines nearly always contain enough records and can be selected by ID alone. The rest
    of the log is parsed only if they contain too few.
    """
    log = read_table(spark, data_dir, "stop_log")

    def parse_first_records(lines: DataFrame) -> DataFrame:
        records = weight_stops(lines).select(
            "line_id", "record_no", "weight_group", "weight"
        )
        return records.orderBy("line_id", "record_no").limit(count)

    cutoff_line_id = (
        log.select("line_id")
        .orderBy("line_id")
        .limit(10 * count)
        .agg(F.max("line_id"))
        .first()[0]
    )
    preview = parse_first_records(log.where(F.col("line_id") <= F.lit(cutoff_line_id)))
    return preview if preview.count() == count else parse_first_records(log)


def log_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log's observed schema: each key's frequency, first-seen time and value statistics."""
    return profile_keys(read_table(spark, data_dir, "stop_log"))


def reading_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines where the weight and route parse modes disagree on stop count or total weight."""
    return compare_parse_modes(read_table(spark, data_dir, "stop_log"))


def log_line_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated log and return the occurrence count of each retained line.

    The output is the ``stop_log`` table in ``output_dir``, which other jobs can use as input.
    """
    folder = output_folder(spark, output_dir, "deduplicated") / "stop_log.parquet"
    deduplicated = folder.write_table(
        deduplicate_lines(read_table(spark, data_dir, "stop_log"))
    )
    return deduplicated.select("line_id", "file_name", "copies", "last_received_at")
