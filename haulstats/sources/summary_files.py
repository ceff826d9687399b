"""Reader for route summary CSV files. Each file is parsed using its own header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.keys import ROUTE_DAY
from haulstats.functions.status import BAD_QUOTE, raise_on_status, is_valid
from haulstats.operators.csv_rows import MAX_ROW_LINES, assemble_csv_rows
from haulstats.operators.summary import CSV_HEADERS, parse_csv_lines
from haulstats.sources.tables import column_names
from haulstats.sources.text_files import read_numbered_lines
from haulstats.storage.scratch import materialize


def read_summary_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = ROUTE_DAY,
    strict: bool = False,
    max_row_lines: int = MAX_ROW_LINES,
) -> DataFrame:
    """Read all rows from a summary CSV file or folder. Each header must include the ``required`` columns.

    The result has the ``route_summary`` columns plus ``file_name``, ``line_no`` (where the row starts),
    ``status`` and ``broken_line``. A row with an improperly closed quote has null fields, the status
    ``bad_quote``, and its first line in ``broken_line``. With ``strict``, such a row fails the job.
    """
    rows = assemble_csv_rows(
        read_numbered_lines(spark, path, line_end="\n"), max_row_lines
    )
    if strict:
        error_context = F.format_string(
            "%s, line %d: %s", "file_name", "line_no", "line"
        )
        rows = rows.withColumn(
            "status",
            raise_on_status(
                F.col("status"), [BAD_QUOTE], "the route summary", error_context
            ),
        )
    rows = materialize(rows, "summary-rows").withColumn(
        "broken_line", F.when(~is_valid(), F.col("line"))
    )
    return parse_csv_lines(rows, required).select(
        F.col("line_id").alias("row_id"),
        *(F.when(is_valid(), F.col(name)).alias(name) for name in CSV_HEADERS),
        "received_at",
        "file_name",
        "line_no",
        "status",
        "broken_line",
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``read_summary_csv`` with the ``route_summary`` schema."""
    return parsed_df.where(is_valid()).select(*column_names("route_summary"))


def broken_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed rows from ``read_summary_csv`` with their file name, line number and rejection reason."""
    return parsed_df.where(~is_valid()).select(
        "row_id", "file_name", "line_no", "status", "broken_line"
    )
