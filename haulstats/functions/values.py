"""Parse strings into typed values. Malformed input returns null and never raises an error.

Spark's casts are more lenient than the input formats (``1d``, ``NaN``, ``2024-1-5``, tabs), so each
cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r" *+[+-]?[0-9]++ *+"
NUMBER = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
DURATION = f"{INTEGER}:{INTEGER}"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
NUMBER_LIMIT = 1e38


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def as_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign and surrounding spaces."""
    return F.when(_matches(text, INTEGER), text.try_cast("bigint"))


def is_number(text: Column) -> Column:
    """Return whether ``text`` is a decimal number (exponent optional) with magnitude below 1e38."""
    # A short string without an exponent cannot reach the limit, so avoid parsing it twice.
    is_short_decimal = (
        (F.octet_length(text) < 38) & ~text.contains("e") & ~text.contains("E")
    )
    return _matches(text, NUMBER) & (
        is_short_decimal | (F.abs(text.try_cast("double")) < NUMBER_LIMIT)
    )


def as_number(text: Column) -> Column:
    """Parse a double. Decimal commas, units, ``NaN`` and ``inf`` return null."""
    return F.when(is_number(text), text.try_cast("double"))


def as_float(text: Column) -> Column:
    """Parse a 32-bit float, matching the precision of the weight and cost labels."""
    return F.when(is_number(text), text.try_cast("float"))


def as_minutes(text: Column) -> Column:
    """Parse an ``H:M`` duration as ``60*H + M``, if it fits in 32 bits. Neither part is limited to a clock range."""
    hours = F.substring_index(text, ":", 1).try_cast("bigint")
    minutes = F.substring_index(text, ":", -1).try_cast("bigint")
    # Add the hours in two halves so intermediate values overflow only if the total would too.
    half = F.try_multiply(hours, F.lit(30))
    return F.when(
        _matches(text, DURATION),
        F.try_add(F.try_add(half, minutes), half).try_cast("int"),
    )


def as_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` calendar date in the years 0001 to 9999."""
    return F.when(_matches(text, DATE), text.try_cast("date"))


def month_of(text: Column) -> Column:
    """Extract ``yyyy-MM`` from a valid date string."""
    return F.when(as_date(text).isNotNull(), F.substring(text, 1, 7))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def is_finite(value: Column) -> Column:
    """Return true for finite doubles, false for NaN or infinite values, and null for null."""
    # Spark orders NaN above infinity, and plain comparisons are pushed down to Parquet.
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)
