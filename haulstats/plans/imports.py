"""Import raw files into the input tables used by all jobs."""

from pyspark.sql import DataFrame, SparkSession

from haulstats.functions.status import is_valid
from haulstats.operators.csv_rows import MAX_ROW_LINES, with_row_number
from haulstats.operators.summary import CSV_HEADERS
from haulstats.sources.summary_files import read_summary_csv
from haulstats.sources.tables import read_table, table_path
from haulstats.sources.text_files import read_numbered_lines
from haulstats.storage.folders import Folder
from haulstats.storage.line_table import LineTable

LINE_TABLES = ("stop_log", "summary_lines", "text_lines", "number_lines")

_QUARANTINE = "_quarantine/rows"


def scan_text_files(spark: SparkSession, text_path: str) -> DataFrame:
    """Read a text file or directory of text files, returning each line with its file name and line number."""
    return read_numbered_lines(spark, text_path).select("file_name", "line_no", "line")


def import_files(
    spark: SparkSession, source_path: str, table: str, data_dir: str
) -> DataFrame:
    """Import raw text or CSV files into an input table. Line tables are loaded incrementally.

    Lines from new files and lines added to existing files are appended with higher ids; existing ids never change.
    A file is rejected if its previously imported lines have changed. The route summary is imported only once;
    later files are corrections and belong in ``summary_lines``.
    """
    if table in LINE_TABLES:
        LineTable(Folder(spark, table_path(data_dir, table))).add_files(source_path)
    elif table == "route_summary":
        import_summary_files(spark, source_path, data_dir)
    else:
        raise ValueError(
            f"cannot import {table!r}; choose one of route_summary, {', '.join(LINE_TABLES)}"
        )
    return read_table(spark, data_dir, table)


def import_summary_files(
    spark: SparkSession,
    summary_path: str,
    data_dir: str,
    strict: bool = False,
    max_row_lines: int = MAX_ROW_LINES,
) -> DataFrame:
    """Import summary CSV files into the ``route_summary`` table and quarantine malformed rows.

    Returns both valid and quarantined rows, with their source file and ``row_no``. The quarantine is the Parquet table
    ``_quarantine/rows`` under the table directory. With ``strict``, a malformed row fails the job and nothing is
    written.
    """
    folder = Folder(spark, table_path(data_dir, "route_summary"))
    with folder.building() as staging:
        rows = with_row_number(
            read_summary_csv(
                spark, summary_path, strict=strict, max_row_lines=max_row_lines
            )
        )
        valid_rows = staging.write_table(rows.where(is_valid()).drop("broken_line"))
        invalid_rows = (staging / _QUARANTINE).write_table(
            rows.where(~is_valid()).drop(*CSV_HEADERS)
        )
    quarantine = (folder / _QUARANTINE).read_table(invalid_rows.schema)
    return folder.read_table(valid_rows.schema).unionByName(
        quarantine, allowMissingColumns=True
    )
