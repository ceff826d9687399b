"""Quoting for column names that come from the data and may contain any character."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
