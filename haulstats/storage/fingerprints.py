"""Fingerprints for detecting whether an input has changed since stored results were computed from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstats.storage.folders import Folder

_MAX_NAMES_IN_ERROR = 10


class ChangedInputError(RuntimeError):
    """Raised when an input has changed and continuing would mix results from its old and new versions."""


def checksum(hash_column: Column) -> Column:
    """Aggregate 64-bit hashes into an order-independent checksum that ignores nulls and cannot overflow."""
    return F.zeroifnull(F.sum(hash_column.cast("decimal(28,0)")))


def fingerprint(df: DataFrame) -> str:
    """Return a row count and checksum string that changes when any row is added, removed or modified."""
    row_count, hash_sum = df.agg(F.count("*"), checksum(row_hash(df))).first()
    return f"{row_count} rows, checksum {hash_sum}"


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of each row. Spark's hash skips nulls, so a null indicator per column is hashed as well."""
    return F.xxhash64(*df.columns, *(F.col(name).isNull() for name in df.columns))


def verify_input_fingerprint(folder: Folder, df: DataFrame, input_name: str) -> None:
    """Save the fingerprint of ``df`` to ``folder`` on first use, and raise if it differs on later calls."""
    current = fingerprint(df)
    if not folder.exists():
        with folder.building() as staging:
            staging.write_note("fingerprint", current)
    elif (previous := folder.read_note("fingerprint")) != current:
        raise ChangedInputError(
            f"{input_name} has changed from {previous} to {current}; use a new output folder"
        )


def raise_if_changed(changed_df: DataFrame, description: str) -> None:
    """Raise ``ChangedInputError`` listing the first few values if the single-column ``changed_df`` is not empty."""
    if sample := changed_df.orderBy(*changed_df.columns).take(_MAX_NAMES_IN_ERROR):
        raise ChangedInputError(
            f"{description} have changed: {', '.join(str(name) for (name,) in sample)}"
        )
