"""Data profiling and quality checks for the stop log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstats.functions.status import BAD_FIELD, BAD_NUMBER, MISSING_KEY, OK
from haulstats.functions.values import is_number
from haulstats.operators.execution import compute_once
from haulstats.operators.stop_log import (
    STRICT_FAILURE_STATUSES,
    extract_effective_fields,
    passes_fast_validation,
    route_stops,
    weight_stops,
)
from haulstats.storage.scratch import materialize

# A valid field has exactly one equals sign, so a doubled one can flag the field retained for a duplicate key.
_DUPLICATE_MARKER = "=="


def summarize_file_quality(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate line counts, status counts and ``extra_aggs`` per file. ``accepted`` means it passes strict mode."""
    status = F.col("status")
    file_stats = records.groupBy("file_name").agg(
        F.count_if(F.col("record_no") == 1).alias("n_lines"),
        *(
            F.count_if(status == name).alias(f"n_{name}")
            for name in (OK, MISSING_KEY, BAD_FIELD, BAD_NUMBER)
        ),
        F.min(F.when(status.isin(*STRICT_FAILURE_STATUSES), F.col("line_id"))).alias(
            "first_bad_line"
        ),
        *extra_aggs,
    )
    return file_stats.withColumn("accepted", F.col("first_bad_line").isNull())


def deduplicate_fields(lines: DataFrame) -> DataFrame:
    """Return one row per record and key, excluding records that are malformed in route mode.

    ``field_value`` is the key's last value, and ``repeated`` flags keys that occur more than once in the record.
    """
    fields = F.col("fields")
    keys = F.transform("fields", _field_key)
    deduped = F.when(
        F.size(F.array_distinct(keys)) == F.size(fields), fields
    ).otherwise(_last_field_per_key(fields))
    records = compute_once(extract_effective_fields(lines), _winners=deduped)
    field = F.col("_field")
    columns = {
        "field_key": _field_key(field),
        "field_value": F.substring_index(field, "=", -1),
        "repeated": field.contains(_DUPLICATE_MARKER),
    }
    return (
        records.withColumn("_field", F.explode("_winners"))
        .withColumns(columns)
        .drop("fields", "_winners", "_field")
    )


def profile_keys(lines: DataFrame) -> DataFrame:
    """Profile each key: record count, first-seen time and value statistics after field deduplication."""
    value, n = F.col("field_value"), F.col("n")
    value_counts = (
        deduplicate_fields(lines)
        .groupBy("field_key", "field_value")
        .agg(
            F.count("*").alias("n"),
            F.count_if("repeated").alias("n_repeated"),
            F.min("received_at").alias("first_seen"),
        )
    )
    return value_counts.groupBy("field_key").agg(
        F.sum(n).alias("n_records"),
        F.sum("n_repeated").alias("n_repeated"),
        F.sum(F.when(value == "", n).otherwise(0)).alias("n_empty"),
        F.sum(F.when(is_number(value), n).otherwise(0)).alias("n_numeric"),
        F.count("*").alias("n_distinct"),
        F.max(F.length(value)).alias("max_length"),
        F.min("first_seen").alias("first_seen"),
    )


def compare_parse_modes(lines: DataFrame, tolerance_kg: float = 0.001) -> DataFrame:
    """Return the lines where the route and weight parse modes disagree on stop count or total weight.

    Only lines that fail fast validation can differ, so only those are parsed in both modes.
    """
    lines = materialize(
        lines.where(~passes_fast_validation(F.col("line"))).select("line_id", "line"),
        "doubtful-lines",
    )
    route_df = route_stops(lines).select(
        "line_id", "weight", F.lit("route").alias("reading")
    )
    weight_df = weight_stops(lines).select(
        "line_id", "weight", F.lit("weight").alias("reading")
    )

    def build_aggs(mode: str) -> list[Column]:
        matches_mode = F.col("reading") == mode
        return [
            F.count_if(matches_mode).alias(f"{mode}_stops"),
            F.sum(F.when(matches_mode, F.col("weight")).otherwise(0.0)).alias(
                f"{mode}_kg"
            ),
        ]

    totals = (
        route_df.unionByName(weight_df)
        .groupBy("line_id")
        .agg(*build_aggs("route"), *build_aggs("weight"))
    )
    stops_differ = F.col("route_stops") != F.col("weight_stops")
    return totals.where(
        stops_differ | (F.abs(F.col("route_kg") - F.col("weight_kg")) > tolerance_kg)
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by text, keeping the lowest ``line_id`` and adding ``copies`` and ``last_received_at``.

    Lines are compared in full. The hash is the first grouping key only so that the aggregate's sort
    avoids comparing long lines with a common prefix.
    """
    return (
        lines.groupBy(F.xxhash64("line"), "line")
        .agg(
            F.min(F.struct("line_id", "file_name", "received_at")).alias("first"),
            F.count("*").alias("copies"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("first.*", "line", "copies", "last_received_at")
    )


def _field_key(field: Column) -> Column:
    return F.substring_index(field, "=", 1)


def _last_field_per_key(fields: Column) -> Column:
    """Sort fields by key and position and keep the last per key, marking it if the key was duplicated."""

    def to_sort_entry(field: Column, position: Column) -> Column:
        return F.struct(
            _field_key(field).alias("key"),
            position.alias("place"),
            field.alias("field"),
        )

    def deduplicate_sorted(entries: Column) -> Column:
        def keep_if_last(entry: Column, index: Column) -> Column:
            is_duplicate = F.get(entries, index - 1)["key"].eqNullSafe(entry["key"])
            is_superseded = F.get(entries, index + 1)["key"].eqNullSafe(entry["key"])
            marked_field = F.replace(
                entry["field"], F.lit("="), F.lit(_DUPLICATE_MARKER)
            )
            return (
                F.when(is_superseded, None)
                .when(is_duplicate, marked_field)
                .otherwise(entry["field"])
            )

        return F.array_compact(F.transform(entries, keep_if_last))

    # The single-element array binds the sorted fields to a lambda variable, so they are sorted only once.
    return F.transform(
        F.array(F.sort_array(F.transform(fields, to_sort_entry))), deduplicate_sorted
    )[0]
