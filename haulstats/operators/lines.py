"""Row-level transformations for plain text inputs. None requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstats.functions.values import as_integer
from haulstats.operators.execution import filter_parseable


def without_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows where ``column`` equals ``value``, using null-safe equality."""
    return df.where(~F.col(column).eqNullSafe(value))


def with_constant_value(df: DataFrame, constant: object = 1) -> DataFrame:
    """Set the ``value`` column to ``constant`` in every row."""
    return df.withColumn("value", F.lit(constant))


def integers(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its parsed integer ``value``, dropping lines that fail to parse."""
    return filter_parseable(lines, value=as_integer(F.col("line"))).drop("line")


def filter_odd_values(df: DataFrame) -> DataFrame:
    """Keep rows whose ``value`` is odd, including negative values."""
    return df.where(F.col("value").bitwiseAND(1) == 1)


def expand(df: DataFrame, factor: int = 100, constant: int = 42) -> DataFrame:
    """Replace ``value`` with the array column ``expanded``: ``[value, value * factor, constant]``.

    Rows where the product overflows 64 bits are dropped.
    """
    product = F.try_multiply("value", F.lit(factor))
    expanded = F.array("value", product, F.lit(constant))
    return df.where(product.isNotNull()).withColumn("expanded", expanded).drop("value")


def flatten(df: DataFrame, column: str) -> DataFrame:
    """Explode an array column into one row per element, with its 1-based index ``slot`` and its ``value``."""
    exploded = df.select("*", F.posexplode(column).alias("slot", "value"))
    return exploded.withColumn("slot", F.col("slot") + 1).drop(column)
