"""Writers and readers for plain-text exports to downstream systems.

Writers fail without making changes if the output folder already exists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstats.storage.folders import Folder


def write_csv(df: DataFrame, folder: Folder) -> None:
    """Write headerless CSV files. Leading and trailing characters up to U+0020 are trimmed from each field."""
    # Without quoteAll, the writer would not quote a field that contains a carriage return.
    with folder.building() as staging:
        df.write.csv(staging.path, escape='"', quoteAll=True, lineSep="\n")


def read_csv(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, preserving embedded line breaks. Empty fields are read as null."""
    return folder.spark.read.csv(
        folder.path, schema=schema, escape='"', multiLine=True, lineSep="\n"
    )


def write_report(
    df: DataFrame, key_column: str, value_column: str, folder: Folder
) -> None:
    """Write text files with one line per row: the key and the unrounded value, separated by a space.

    Line breaks in keys are backslash-escaped so that each row stays on a single line.
    """
    escaped_key = F.replace(
        F.replace(key_column, F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r")
    )
    with folder.building() as staging:
        df.select(
            F.concat_ws(" ", escaped_key, F.col(value_column).cast("string"))
        ).write.text(staging.path)


def read_report(folder: Folder, key_column: str, value_column: str) -> DataFrame:
    """Read the output of ``write_report``. Lines are split on the last space, since keys may contain spaces."""
    # Read whole files, because Spark's line reader would strip a leading byte order mark from the first key.
    files = folder.spark.read.text(folder.path, wholetext=True)
    line = F.col("line")
    value = F.substring_index(line, " ", -1)
    return (
        files.select(F.explode(F.split("value", "\n")).alias("line"))
        .where(line != "")
        .select(
            F.left(line, F.length(line) - F.length(value) - 1).alias(key_column),
            value.cast("double").alias(value_column),
        )
    )
