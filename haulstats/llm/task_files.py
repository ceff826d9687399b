"""Byte-range reads and binary file writes from tasks, which Spark's built-in data sources do not support.

Spark lists the files and distributes the ranges. Tasks open them through Arrow's file systems, which
support shared folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BYTES_PER_TASK = 128 * 1024 * 1024


def list_file_ranges(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    """List the byte ranges of non-empty files under ``path``: ``file``, file ``size``, ``start`` and ``end``."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True).where(
        "length > 0"
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes).cast("bigint")
    )
    ranges = files.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("length").alias("size"),
        F.explode(starts).alias("start"),
    )
    return ranges.withColumn("end", F.least(F.col("start") + range_bytes, "size"))


def repartition_by_bytes(ranges: DataFrame) -> DataFrame:
    """Repartition ``ranges`` by the bytes they cover. The rows are so small that Spark would otherwise use one task."""
    num_ranges, total_bytes = ranges.agg(
        F.count("*"), F.zeroifnull(F.sum(F.col("end") - F.col("start")))
    ).first()
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(
        max(1, min(num_ranges, max(parallelism, total_bytes // _BYTES_PER_TASK)))
    )


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def task_output(folder_uri: str, extension: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield this task's output file name and stream. The file is committed on success; a task retry overwrites it."""
    task_context = TaskContext.get()
    file_system, folder = _resolve_filesystem(folder_uri)
    name = f"part-{task_context.partitionId():06d}{extension}"
    temp_path = f"{folder}/.{name}.attempt-{task_context.taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as stream:
        yield name, stream
    file_system.move(temp_path, f"{folder}/{name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
