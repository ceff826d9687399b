"""Merge the stop history and log into one table, flagging duplicates and normalizing values."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstats.functions.status import (
    BAD_DATE,
    BAD_NUMBER,
    MISSING_KEY,
    OK,
    DUPLICATE,
    is_valid,
)
from haulstats.functions.text import WHITE_SPACE, strip
from haulstats.functions.values import is_finite
from haulstats.operators.execution import compute_once
from haulstats.operators.joins import broadcast_if_small, join_lookup
from haulstats.operators.stop_log import LOG_KEYS, route_reading

_LENIENT_DATE_PATTERN = r"\A(?!0000)([0-9]{4}[-.][0-9]{1,2}[-.][0-9]{1,2})(?: |\z)"


def checked_stops(history: DataFrame, log: DataFrame) -> DataFrame:
    """Normalize and validate all history rows and log records, adding ``status`` and keeping raw values in ``typed``.

    Each row represents ``copies`` input rows, which exceeds 1 only for the duplicates of a history row.
    """
    raw_stops = _history_rows(history).unionByName(
        _log_records(log), allowMissingColumns=True
    )
    normalized = compute_once(
        raw_stops.withColumn("typed", F.struct(*LOG_KEYS)),
        route=F.ltrim(strip(F.col("route")), F.lit("0")),
        service_date=_parse_service_date(strip(F.col("stop_date"))),
        vehicle_type=strip(F.col("vehicle_type")),
        weight_group=F.nullif(
            F.regexp_replace("weight_group", WHITE_SPACE, ""), F.lit("")
        ),
    )
    has_required_keys = (
        (F.col("route") != "")
        & (F.col("vehicle_type") != "")
        & F.col("stop_date").isNotNull()
    )
    status = (
        F.when(~is_valid(), F.col("status"))
        .when(
            ~has_required_keys.eqNullSafe(True) | F.col("weight").isNull(), MISSING_KEY
        )
        .when(F.col("service_date").isNull(), BAD_DATE)
        .when(~is_finite(F.col("weight")), BAD_NUMBER)
        .otherwise(OK)
    )
    return normalized.withColumn("status", status).drop("stop_date")


def normalize_vehicle_types(stops: DataFrame) -> DataFrame:
    """Map vehicle types that differ only in case or Unicode form to their most frequent spelling among valid stops."""

    # Spark has no built-in Unicode normalization, so run a Python UDF on the distinct spellings only.
    @F.arrow_udf("string")
    def normalize_text(spellings: pa.Array) -> pa.Array:
        return pa.array(
            [
                unicodedata.normalize("NFC", text.lower())
                for text in spellings.to_pylist()
            ],
            pa.string(),
        )

    frequency_window = Window.partitionBy("folded").orderBy(
        F.desc("count"), "vehicle_type"
    )
    counts = (
        stops.where(is_valid())
        .groupBy("vehicle_type")
        .count()
        .withColumn("folded", normalize_text("vehicle_type"))
    )
    spelling_lookup = counts.select(
        "vehicle_type", F.first("vehicle_type").over(frequency_window).alias("_common")
    )
    joined = join_lookup(
        stops,
        broadcast_if_small(spelling_lookup, "spellings"),
        ["vehicle_type"],
        "left",
    )
    return joined.withColumn(
        "vehicle_type", F.coalesce("_common", "vehicle_type")
    ).drop("_common")


def _history_rows(history: DataFrame) -> DataFrame:
    counts = history.groupBy(F.col("stop_id").alias("source_id"), *LOG_KEYS).count()
    first_occurrence = F.struct(
        F.lit(OK).alias("status"), F.lit(1).cast("bigint").alias("copies")
    )
    duplicates = F.struct(
        F.lit(DUPLICATE).alias("status"), (F.col("count") - 1).alias("copies")
    )
    flagged = counts.select("*", F.inline(F.array(first_occurrence, duplicates))).where(
        "copies > 0"
    )
    return flagged.withColumns(
        {"origin": F.lit("history"), "record_no": F.lit(1)}
    ).drop("count")


def _log_records(log: DataFrame) -> DataFrame:
    """Parse log records and flag duplicate lines, grouping by SHA-256 digest rather than by the full text."""
    lines = log.select("line_id", "line", F.unhex(F.sha2("line", 256)).alias("digest"))
    duplicates = (
        lines.groupBy("digest")
        .agg(F.min("line_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    joined = join_lookup(
        lines,
        broadcast_if_small(duplicates.drop("n"), "resent-lines"),
        ["digest"],
        "left",
    )
    return route_reading(
        joined.drop("digest"), optional=["parcels", "weight_group"]
    ).select(
        F.lit("log").alias("origin"),
        F.col("line_id").alias("source_id"),
        "record_no",
        *LOG_KEYS,
        F.when(F.col("line_id") > F.col("first_id"), DUPLICATE)
        .otherwise(F.col("status"))
        .alias("status"),
        F.lit(1).cast("bigint").alias("copies"),
        F.when(~is_valid(), F.col("record")).alias("record"),
    )


def _parse_service_date(text: Column) -> Column:
    """Parse dates like ``2024-03-05`` or ``2024.3.5``, ignoring anything after a space. Invalid dates become null."""
    return F.replace(
        F.regexp_extract(text, _LENIENT_DATE_PATTERN, 1), F.lit("."), F.lit("-")
    ).try_cast("date")
