"""Input table schemas and readers. Each table is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from haulstats.storage.folders import Folder

SCHEMAS = {
    "stop_log": "line_id bigint, file_name string, received_at timestamp, line string",
    "stop_history": (
        "stop_id bigint, route string, stop_date string, vehicle_type string, weight double, "
        "parcels bigint, weight_group string, received_at timestamp"
    ),
    "route_summary": (
        "row_id bigint, route string, stop_date string, m string, total_distance string, "
        "total_weight string, total_time string, total_cost string, received_at timestamp"
    ),
    "summary_lines": "line_id bigint, file_name string, received_at timestamp, line string",
    "text_lines": "line_id bigint, line string",
    "number_lines": "line_id bigint, line string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def column_names(table_name: str) -> list[str]:
    """Return the column names of ``table_name``."""
    return [column.split()[0] for column in SCHEMAS[table_name].split(",")]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, dropping any partition columns that are not in its declared schema.

    The explicit schema avoids triggering a Spark job for schema inference.
    """
    folder = Folder(spark, table_path(data_dir, table_name))
    if table_name == "stop_history" and folder.is_half_replaced():
        raise OSError(
            f"a compaction of {folder} has not finished; run it again to complete the table"
        )
    return folder.read_table(SCHEMAS[table_name]).select(*column_names(table_name))
