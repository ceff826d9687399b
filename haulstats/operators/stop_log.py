"""Parse the stop log.

A line contains one record per stop, ``{{key=value}{key=value}}{{key=value}}``, with no escaping. There
are two parse modes, which agree on well-formed lines and differ on malformed ones:

* **Route mode** (``route_reading``) feeds route-days and models. It unconditionally strips two characters
  from each end of the line, and ignores the first field without ``=`` and all later ones. A remaining
  field with multiple ``=`` makes the record malformed. For duplicate keys, the last value is used.
* **Weight mode** (``weight_reading``) feeds the weight statistics. It strips whitespace around the line,
  requires exactly one ``=`` in every field, and uses the last numeric weight, defaulting to 0.

Both assign every record a ``status`` and drop nothing, so callers choose what to keep and what to
quarantine. Parsing requires no shuffle and supports streaming. Columns other than ``line`` pass through.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstats.functions.status import (
    BAD_FIELD,
    BAD_NUMBER,
    MISSING_KEY,
    OK,
    raise_on_status,
    is_valid,
)
from haulstats.functions.text import trim_bytes, remove_prefix, strip
from haulstats.functions.values import as_integer, as_number
from haulstats.operators.execution import compute_once, ensure_parallelism

# Maps column names to their keys in the log.
LOG_KEYS = {
    "route": "marsrutas",
    "stop_date": "sustojimo data",
    "vehicle_type": "Masinos tipas",
    "weight": "svoris",
    "parcels": "siuntu skaicius",
    "weight_group": "svorio grupe",
}
NUMERIC_COLUMNS = {"weight": as_number, "parcels": as_integer}
WEIGHED_STOP_COLUMNS = ("route", "stop_date", "vehicle_type", "weight")
STRICT_FAILURE_STATUSES = (BAD_FIELD, BAD_NUMBER)

RECORD_SEPARATOR = r"\}\}\{\{"
FIELD_SEPARATOR = r"\}\{"

# A key or value ends at an equals sign or a field separator, and may contain other braces. Possessive
# quantifiers keep matching time linear and stack depth constant regardless of record length.
_NON_DELIMITER_PATTERN = "[^=}]*"
_FIELD_TEXT_PATTERN = (
    rf"(?>{_NON_DELIMITER_PATTERN})(?:\}}(?!\{{){_NON_DELIMITER_PATTERN})*+"
)


def split_records(lines: DataFrame) -> DataFrame:
    """Split lines into one row per route-mode record, with a 1-based ``record_no`` and the text as ``record``."""
    return _explode_records(lines, _strip_line_delimiters(F.col("line")))


def record_count(line: Column) -> Column:
    """Count a line's records in route mode. An empty line counts as one record."""
    return F.regexp_count(_strip_line_delimiters(line), F.lit(RECORD_SEPARATOR)) + 1


def route_reading(
    lines: DataFrame,
    required: Sequence[str] = WEIGHED_STOP_COLUMNS,
    optional: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Parse every record in route mode into typed ``required`` and ``optional`` columns and a ``status``.

    The status is, in order of precedence, ``bad_field`` (malformed), ``missing_key`` (a required key is
    absent; an empty value counts as present), ``bad_number`` (a required number cannot be parsed) or
    ``ok``. With ``strict``, ``bad_field`` and ``bad_number`` fail the job.
    """
    names = [*required, *optional]
    scanned = compute_once(
        split_records(lines), _scan=_scan_fields(F.col("record"), names)
    )
    raw_values = {name: _scanned_value(names, name) for name in names}
    numeric_cols = {
        name: parse(raw_values[name])
        for name, parse in NUMERIC_COLUMNS.items()
        if name in names
    }
    typed = compute_once(scanned, **numeric_cols) if numeric_cols else scanned
    status = (
        F.when(_scan_hit_multiple_equals(), BAD_FIELD)
        .when(
            _any([_scanned_field(names, name) == "" for name in required]), MISSING_KEY
        )
        .when(
            _any([F.col(name).isNull() for name in required if name in numeric_cols]),
            BAD_NUMBER,
        )
        .otherwise(OK)
    )
    string_cols = {name: raw_values[name] for name in names if name not in numeric_cols}
    return typed.withColumns(
        string_cols | {"status": _enforce_strict_mode(status, strict)}
    ).drop("_scan")


def route_stops(
    lines: DataFrame,
    required: Sequence[str] = WEIGHED_STOP_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Parse lines in route mode and return only the valid records."""
    return (
        route_reading(lines, required, strict=strict)
        .where(is_valid())
        .drop("status", "record")
    )


def extract_effective_fields(lines: DataFrame) -> DataFrame:
    """Return well-formed route-mode records with their ``fields``, stopping at the first field without ``=``."""
    records = compute_once(
        split_records(lines), _scan=_scan_fields(F.col("record"), [])
    )
    leading_fields = F.regexp_extract_all(
        "record",
        F.lit(rf"\G({_FIELD_TEXT_PATTERN}={_FIELD_TEXT_PATTERN}){FIELD_SEPARATOR}"),
        1,
    )
    fields = F.when(_scan_reached_end(), F.split("record", FIELD_SEPARATOR)).otherwise(
        leading_fields
    )
    return compute_once(
        records.where(~_scan_hit_multiple_equals()), fields=fields
    ).drop("record", "_scan")


def weight_reading(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse every record in weight mode into ``weight_group``, ``weight``, ``defaulted`` and ``status``.

    ``defaulted`` is true when a missing or unparseable weight was replaced with 0. The status is
    ``bad_field`` (malformed), ``missing_key`` (missing or empty group) or ``ok``. With
    ``strict``, ``bad_field`` fails the job.
    """
    line, record = F.col("line"), F.col("record")
    stripped = F.when(line.startswith("{") & line.endswith("}"), line).otherwise(
        strip(line)
    )
    records = _explode_records(lines, stripped).withColumn(
        "record", remove_prefix(record, "{{")
    )
    names = ["weight_group", "weight"]
    scanned = compute_once(records, _scan=_scan_fields(record, names))
    extracted = compute_once(
        scanned,
        **{name: _remove_double_braces(_scanned_value(names, name)) for name in names},
    )
    typed = extracted.withColumn(
        "weight", F.coalesce(as_number(F.col("weight")), _last_valid_weight(record))
    )
    status = (
        F.when(~_scan_reached_end(), BAD_FIELD)
        .when(F.col("weight_group") != "", OK)
        .otherwise(MISSING_KEY)
    )
    return typed.withColumns(
        {
            "weight": F.coalesce("weight", F.lit(0.0)),
            "defaulted": F.col("weight").isNull(),
            "status": _enforce_strict_mode(status, strict),
        }
    ).drop("_scan")


def weight_stops(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines in weight mode and return only the valid records."""
    return weight_reading(lines, strict).where(is_valid()).drop("status", "record")


def reject_grouping_columns() -> list[Column]:
    """Return grouping columns that are constant for valid records and unique for each rejected record.

    Grouping by them lets a single pass over the log produce both an aggregate and the quarantined records.
    """
    detail_cols = ("line_id", "record_no", "file_name", "record")
    return [
        F.col("status"),
        *(F.when(~is_valid(), F.col(name)).alias(name) for name in detail_cols),
    ]


def passes_fast_validation(line: Column) -> Column:
    """Check, without a full parse, that both modes accept every record in a line with the same weights.

    Nearly all well-formed lines pass, and malformed lines never do.
    """
    lbrace, rbrace, text = r"\{", r"\}", "[^{}=]*"
    weight_key = LOG_KEYS["weight"]
    group_key = LOG_KEYS["weight_group"]
    weight_pattern = rf"{weight_key}=[0-9]{{1,30}}+(?:\.[0-9]++)?"
    other_field_pattern = f"(?!{weight_key}=|{group_key}={rbrace}){text}={text}"
    record_pattern = f"{lbrace}(?:{lbrace}(?:{weight_pattern}|{other_field_pattern}){rbrace})++{rbrace}"

    def is_missing_key(record: Column) -> Column:
        return _any(
            [
                ~record.contains("{" + LOG_KEYS[name] + "=")
                for name in (*WEIGHED_STOP_COLUMNS, "weight_group")
            ]
        )

    records = F.split(line, rbrace + rbrace + lbrace)
    return line.rlike(rf"\A(?:{record_pattern})++\z") & ~F.exists(
        records, is_missing_key
    )


def _strip_line_delimiters(line: Column) -> Column:
    has_braces = line.startswith("{{") & line.endswith("}}")
    return F.when(has_braces, trim_bytes(line, front=2, back=2)).otherwise(
        F.substring(line, 3, F.length(line) - 4)
    )


def _explode_records(lines: DataFrame, body: Column) -> DataFrame:
    exploded = F.posexplode(F.split(body, RECORD_SEPARATOR)).alias(
        "record_no", "record"
    )
    records = ensure_parallelism(lines).select("*", exploded)
    return records.withColumn("record_no", F.col("record_no") + 1).drop("line")


def _scan_fields(record: Column, names: Sequence[str]) -> Column:
    """Scan a record's fields in a single pass, stopping at the first without exactly one ``=``.

    A repeated capture group keeps its last match, so duplicate keys resolve to their last value.
    The groups are joined with ``=``, which none of them can contain, and split into an array:

    ====== ========================================================================
    0      empty unless the scan stopped at a field with multiple ``=``
    1      empty unless the scan stopped at a field with no ``=``
    2 ...  the value and closing brace for each of ``names``, or empty if absent
    ====== ========================================================================
    """
    # Text without braces is tried first only because it matches faster.
    value_pattern = rf"(?:{_NON_DELIMITER_PATTERN}|{_FIELD_TEXT_PATTERN})\}}"
    capture_patterns = [f"{LOG_KEYS[name]}=({value_pattern})" for name in names]
    skip_patterns = [
        rf"{text}={text}\}}" for text in (_NON_DELIMITER_PATTERN, _FIELD_TEXT_PATTERN)
    ]
    valid_fields_pattern = rf"(?:(?:{'|'.join(capture_patterns + skip_patterns)})\{{)*+"
    remainder_pattern = rf"(?:{_FIELD_TEXT_PATTERN}=.*(\{{)|.*(\{{))?"
    replacement = "=".join(
        f"${group_no}"
        for group_no in [len(names) + 1, len(names) + 2, *range(1, len(names) + 1)]
    )
    terminated = F.concat(record, F.lit("}{"))
    return F.split(
        F.regexp_replace(
            terminated, rf"(?s)\A{valid_fields_pattern}{remainder_pattern}", replacement
        ),
        "=",
    )


def _scan_hit_multiple_equals() -> Column:
    return F.col("_scan")[0] != ""


def _scan_reached_end() -> Column:
    return ~_scan_hit_multiple_equals() & (F.col("_scan")[1] == "")


def _scanned_field(names: Sequence[str], name: str) -> Column:
    return F.col("_scan")[2 + names.index(name)]


def _scanned_value(names: Sequence[str], name: str) -> Column:
    captured = _scanned_field(names, name)
    return F.when(captured != "", trim_bytes(captured, back=1))


def _remove_double_braces(value: Column) -> Column:
    return F.replace(F.replace(value, F.lit("}}")), F.lit("{{"))


def _last_valid_weight(record: Column) -> Column:
    values = F.regexp_extract_all(
        record,
        F.lit(rf"(?:\A|{FIELD_SEPARATOR}){LOG_KEYS['weight']}=({_FIELD_TEXT_PATTERN})"),
        1,
    )
    weights = F.transform(values, lambda value: as_number(_remove_double_braces(value)))
    return F.try_element_at(F.array_compact(weights), F.lit(-1))


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _enforce_strict_mode(status: Column, strict: bool) -> Column:
    return (
        raise_on_status(
            status, STRICT_FAILURE_STATUSES, "the stop log", F.col("record")
        )
        if strict
        else status
    )
