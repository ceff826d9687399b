"""Helpers for the ``status`` column, which marks an input row as valid or gives its rejection reason."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
BAD_FIELD = "bad_field"
MISSING_KEY = "missing_key"
BAD_NUMBER = "bad_number"
MISSING_LABEL = "missing_label"
BAD_DURATION = "bad_duration"
BAD_QUOTE = "bad_quote"
BAD_DATE = "bad_date"
DUPLICATE = "repeat"
NO_STOPS = "no_stops"


def is_valid() -> Column:
    """Return whether a row passed all validation checks."""
    return F.col("status") == OK


def raise_on_status(
    status: Column, fatal_statuses: Sequence[str], context: str, text: Column
) -> Column:
    """Return ``status``, or fail the job with a message that includes ``text`` if it is in ``fatal_statuses``."""
    message = F.concat(status, F.lit(f" in {context}: "), text)
    return F.when(status.isin(*fatal_statuses), F.raise_error(message)).otherwise(
        status
    )
