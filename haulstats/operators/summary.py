"""The route summary: one row per route-day, as a rule, with its reported totals still as text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstats.functions.csv_cells import cell_value, split_cells
from haulstats.functions.keys import ROUTE_DAY, has_route_day, route_day_id
from haulstats.functions.status import (
    BAD_DURATION,
    BAD_NUMBER,
    MISSING_KEY,
    MISSING_LABEL,
    OK,
    raise_on_status,
)
from haulstats.functions.text import BYTE_ORDER_MARK, remove_prefix
from haulstats.functions.values import as_float, as_minutes
from haulstats.operators.execution import compute_once, filter_parseable
from haulstats.operators.joins import broadcast_if_small, join_lookup
from haulstats.operators.ranking import get_latest_per_key

# Maps each column name to its CSV header.
CSV_HEADERS = {
    "route": "marsrutas",
    "stop_date": "sustojimo data",
    "m": "M",
    "total_distance": "BendrasAtstumas",
    "total_weight": "BendrasSvoris",
    "total_time": "BendrasLaikas",
    "total_cost": "BendraKaina",
}
VALUE_COLUMNS = ("m", "total_distance", "total_weight", "total_time", "total_cost")

# Maps each typed label to its source column and parser.
LABELS = {
    "total_minutes": ("total_time", as_minutes),
    "total_weight": ("total_weight", as_float),
    "total_cost": ("total_cost", as_float),
}
ORIGIN_SUMMARY = "summary"
ORIGIN_CORRECTION = "correction"


def parse_label(name: str) -> Column:
    """Parse one of ``LABELS``, returning null where the source value is null or unparseable."""
    source_column, parse = LABELS[name]
    return parse(F.col(source_column))


def parse_csv_lines(lines: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Parse the data lines of summary CSV files, replacing ``line`` with the summary columns.

    Each file's header is its non-blank line with the lowest ``line_id``, and columns are matched by exact
    name. Fields that are empty, past the end of the line or absent from the header become null. The job
    fails if a header is missing a ``required`` column.
    """
    non_blank_lines = lines.where(F.col("line").rlike("[^ ]"))
    headers = broadcast_if_small(
        _parse_file_headers(non_blank_lines, required), "file-layouts"
    )
    data_lines = join_lookup(non_blank_lines, headers, ["file_name"]).where(
        F.col("line_id") != F.col("_header_id")
    )
    return data_lines.withColumn("_cells", split_cells(F.col("line"))).select(
        *(column for column in lines.columns if column != "line"),
        *(
            cell_value(F.get("_cells", F.col("_places")[column])).alias(column)
            for column in CSV_HEADERS
        ),
    )


def with_label(summary: DataFrame, name: str, strict: bool = False) -> DataFrame:
    """Add one of ``LABELS`` as the double column ``label``, and a ``status`` marking rows valid for training.

    With ``strict``, an unparseable duration fails the job. An unparseable number never does.
    """
    source_column, parse = LABELS[name]
    raw_value = F.col(source_column)
    parse_error_status = BAD_DURATION if parse is as_minutes else BAD_NUMBER
    status = (
        F.when(raw_value.isNotNull() & F.col("label").isNull(), parse_error_status)
        .when(~has_route_day(), MISSING_KEY)
        .when(raw_value.isNull(), MISSING_LABEL)
        .otherwise(OK)
    )
    labelled = compute_once(summary, label=parse(raw_value).cast("double"))
    return labelled.withColumn(
        "status", _enforce_strict_mode(status, raw_value, strict)
    )


def with_typed_labels(summary: DataFrame, strict: bool = False) -> DataFrame:
    """Parse all ``LABELS`` and count the missing and unparseable values in each row.

    ``status`` flags any parse failure, and ``raw`` preserves the three source strings. With ``strict``,
    an unparseable duration fails the job.
    """
    raw = F.struct(*(source_column for source_column, _ in LABELS.values()))
    rows = summary.select("row_id", *ROUTE_DAY, raw.alias("raw"))
    raw_values = {
        name: F.col("raw")[source_column] for name, (source_column, _) in LABELS.items()
    }
    parsed = compute_once(
        rows, **{name: parse(raw_values[name]) for name, (_, parse) in LABELS.items()}
    )
    parse_failed = {
        name: raw_value.isNotNull() & F.col(name).isNull()
        for name, raw_value in raw_values.items()
    }
    n_parse_errors = sum(flag.cast("int") for flag in parse_failed.values())
    status = (
        F.when(parse_failed["total_minutes"], BAD_DURATION)
        .when(n_parse_errors > 0, BAD_NUMBER)
        .otherwise(OK)
    )
    return parsed.withColumns(
        {
            "n_missing": sum(
                raw_value.isNull().cast("int") for raw_value in raw_values.values()
            ),
            "n_unreadable": n_parse_errors,
            "status": _enforce_strict_mode(status, raw_values["total_minutes"], strict),
        }
    )


def key_by_route_day_id(summary: DataFrame) -> DataFrame:
    """Return the raw weight and cost strings keyed by route-day ``id``, dropping rows without a route-day."""
    return summary.where(has_route_day()).select(
        "total_weight", "total_cost", route_day_id().alias("id")
    )


def find_key_conflicts(summary: DataFrame) -> DataFrame:
    """Find and classify duplicate route-day ids.

    ``kind`` is ``collision`` if different route-days share the id, ``conflict`` if rows for the same
    route-day have different values, and ``repeat`` otherwise.
    """
    id_stats = (
        summary.where(has_route_day())
        .groupBy(route_day_id().alias("id"))
        .agg(
            F.count("*").alias("n_rows"),
            # For a given id, the route determines the date, so counting distinct routes is enough.
            F.count_distinct("route").alias("n_keys"),
            F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("n_versions"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    kind = (
        F.when(F.col("n_keys") > 1, "collision")
        .when(F.col("n_versions") > 1, "conflict")
        .otherwise("repeat")
    )
    return id_stats.where(F.col("n_rows") > 1).withColumn("kind", kind)


def get_latest_valid_values(summary: DataFrame, **values: Column) -> DataFrame:
    """Return ``values`` from the highest ``row_id`` per route-day, ignoring rows where any of them is null."""
    valid_rows = filter_parseable(summary.where(has_route_day()), **values)
    return valid_rows.groupBy(*ROUTE_DAY).agg(
        *(F.max_by(name, "row_id").alias(name) for name in values)
    )


def to_version_records(rows: DataFrame, origin: str, id_column: str) -> DataFrame:
    """Project summary rows or corrections onto the common schema that ``latest_versions`` expects."""
    return rows.select(
        *ROUTE_DAY,
        *VALUE_COLUMNS,
        "received_at",
        F.lit(origin).alias("origin"),
        F.col(id_column).alias("source_id"),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently received version per route-day. Ties go to corrections, then the highest id."""
    precedence = F.struct(
        "received_at", F.col("origin") == ORIGIN_CORRECTION, "source_id"
    )
    return get_latest_per_key(versions, ROUTE_DAY, precedence)


def _parse_file_headers(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each file's header line id and zero-based column indexes, with -1 for missing optional columns."""

    def get_index(column: str) -> Column:
        index = (F.array_position("names", CSV_HEADERS[column]) - 1).cast("int")
        error_message = F.concat(
            "file_name", F.lit(f" has no column {CSV_HEADERS[column]}")
        )
        return (
            F.when(index < 0, F.raise_error(error_message)).otherwise(index)
            if column in required
            else index
        )

    header = remove_prefix(F.min_by("line", "line_id"), BYTE_ORDER_MARK)
    return (
        lines.groupBy("file_name")
        .agg(F.min("line_id").alias("_header_id"), header.alias("header"))
        .withColumn("names", F.transform(split_cells(F.col("header")), cell_value))
        .select(
            "file_name",
            "_header_id",
            F.struct(*(get_index(c).alias(c) for c in CSV_HEADERS)).alias("_places"),
        )
    )


def _enforce_strict_mode(status: Column, raw_value: Column, strict: bool) -> Column:
    return (
        raise_on_status(status, [BAD_DURATION], "the route summary", raw_value)
        if strict
        else status
    )
