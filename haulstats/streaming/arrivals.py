"""Streaming sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from haulstats.sources.tables import SCHEMAS, column_names, read_table, table_path
from haulstats.storage.fingerprints import verify_input_fingerprint
from haulstats.storage.folders import Folder

# Limits how many files are reprocessed after an interruption, regardless of table size.
_MAX_FILES_PER_BATCH = 10_000


def read_folder_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path).select(*column_names(table))


def replay_table(
    data_dir: str, table: str, job_dir: Folder, batches: int = 3
) -> DataFrame:
    """Stream a stored table, splitting its files across ``batches``, to backfill the job in ``job_dir``.

    A directory is read in place, and later runs pick up newly added files. A single file cannot be
    monitored or split across batches, so its rows are first copied unchanged into several files in
    the job directory. Later runs fail if that source file has changed.
    """
    spark = job_dir.spark
    source = Folder(spark, table_path(data_dir, table))
    if source.is_file():
        df = read_table(spark, data_dir, table)
        source = job_dir / "replayed" / table
        verify_input_fingerprint(
            job_dir / "_inputs" / table, df, f"the single file of {table}"
        )
        if not source.exists():
            with source.building() as staging_dir:
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / batches)
                ).parquet(staging_dir.path)
    n_files = len(source.read_table(SCHEMAS[table]).inputFiles())
    return read_folder_stream(
        spark,
        source.path,
        table,
        min(math.ceil(n_files / batches), _MAX_FILES_PER_BATCH) or 1,
    )
