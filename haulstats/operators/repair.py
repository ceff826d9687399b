"""Recover stops from quarantined log records.

Only unambiguous repairs are applied, and values are never imputed:

* whitespace or a byte order mark around the line is removed;
* a field without ``=`` is skipped, and the fields after it are still parsed;
* a free-text remark may contain ``=``, and ``key==value`` is parsed as ``key=value``;
* if the exact key is absent, keys are matched ignoring case and surrounding spaces;
* a weight may have a decimal comma or the unit ``kg``;
* on a truncated line, only complete fields are used. The unterminated field is dropped, since ``12``
  could be a truncated ``125.5``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstats.functions.status import BAD_FIELD, BAD_NUMBER, MISSING_KEY, OK
from haulstats.functions.text import BYTE_ORDER_MARK, WHITE_SPACE, strip
from haulstats.functions.values import as_integer, as_number
from haulstats.operators.execution import compute_once
from haulstats.operators.joins import join_lookup
from haulstats.operators.stop_log import FIELD_SEPARATOR, LOG_KEYS, record_count

_TEXT_COLUMNS = ("route", "stop_date", "vehicle_type")


def repair_records(quarantine: DataFrame, lines: DataFrame) -> DataFrame:
    """Reparse quarantined records leniently. Rows with ``status`` ok are the recovered, typed stops.

    ``lines`` is the source log. It is used to restore the characters that route mode stripped
    from each end of a line, which on a malformed line may not have been braces.
    """
    restored = _restore_line_ends(quarantine.drop("status"), lines)
    fields = F.filter(
        _extract_complete_fields(F.col("_whole")), lambda field: field.contains("=")
    )
    parsed = compute_once(restored, _fields=fields)
    raw_values = {
        name: _get_field_value(F.col("_fields"), LOG_KEYS[name])
        for name in (*_TEXT_COLUMNS, "weight", "parcels")
    }
    extracted = compute_once(parsed, **raw_values)

    required_values = F.array(*_TEXT_COLUMNS, "weight")
    weight = _parse_weight_leniently(F.col("weight"))
    status = (
        F.when(F.exists(required_values, lambda value: value.contains("=")), BAD_FIELD)
        .when(F.exists(required_values, F.isnull), MISSING_KEY)
        .when(weight.isNull(), BAD_NUMBER)
        .otherwise(OK)
    )
    typed = extracted.withColumns(
        {"weight": weight, "parcels": as_integer(F.col("parcels")), "status": status}
    )
    return typed.drop("_whole", "_fields")


def _restore_line_ends(quarantine: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``_whole``, the record text from its first key through its closing braces, where present."""
    line = F.col("line")
    malformed = lines.where(
        ~(line.startswith("{{") & line.endswith("}}")) & (F.length(line) >= 4)
    )
    line_ends = malformed.select(
        "line_id",
        F.left(line, F.lit(2)).alias("_head"),
        F.right(line, F.lit(2)).alias("_tail"),
        record_count(line).alias("_records"),
    )
    prefix = F.when(F.col("record_no") == 1, F.col("_head"))
    suffix = F.when(F.col("record_no") == F.col("_records"), F.col("_tail")).otherwise(
        "}}"
    )
    leading_pattern = rf"\A(?:{WHITE_SPACE}|{BYTE_ORDER_MARK}|\{{)*+"
    full_record = F.regexp_replace(
        F.concat_ws("", prefix, "record", suffix), leading_pattern, ""
    )
    joined = join_lookup(quarantine, line_ends, ["line_id"], "left")
    return joined.select(*quarantine.columns, strip(full_record).alias("_whole"))


def _extract_complete_fields(record: Column) -> Column:
    """Return the fields terminated by a closing brace, discarding any truncated text after the last one."""
    parts = F.split(F.regexp_replace(record, r"\}\}?\{?\z", "}{"), FIELD_SEPARATOR)
    return F.slice(parts, 1, F.size(parts) - 1)


def _get_field_value(fields: Column, key: str) -> Column:
    exact_matches = F.filter(fields, lambda field: field.startswith(f"{key}="))
    normalized_matches = F.filter(
        fields,
        lambda field: F.lower(F.trim(F.substring_index(field, "=", 1))) == key.lower(),
    )
    field = F.coalesce(
        F.try_element_at(exact_matches, F.lit(-1)),
        F.try_element_at(normalized_matches, F.lit(-1)),
    )
    return F.regexp_replace(field, r"\A[^=]*+=++", "")


def _parse_weight_leniently(text: Column) -> Column:
    without_unit = F.regexp_replace(strip(text), r"(?i)kg\z", "")
    # A comma before three digits could be a thousands separator, so a decimal comma must precede one or two.
    return as_number(
        F.regexp_replace(without_unit, r"\A([+-]?[0-9]+),([0-9]{1,2} *)\z", "$1.$2")
    )
