"""Readers that load raw text files as DataFrames with one row per line.

LF, CRLF and CR are all line terminators, and the final terminator is optional. A byte order mark at the
start of a file is stripped.
"""

from contextlib import ExitStack
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstats.operators.joins import broadcast_if_small, join_lookup
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import materialize

_SPLIT = ("file_name", "_split_start")
_FILES_LISTED_BY_A_TASK = 1000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` into a ``line`` column, for jobs that do not depend on line order."""
    return spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", "line"
    )


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    line_end: str | None = None,
    known_files: DataFrame | None = None,
    listing: DataFrame | None = None,
    cache_scope: ExitStack | None = None,
) -> DataFrame:
    """Read the files under ``path`` with the ``stop_log`` schema plus a per-file ``line_no``.

    ``line_id`` starts at 1 and is ordered by ``file_name`` (relative to ``path``), then by position in the file.
    ``received_at`` is the file's modification time. If ``line_end`` is set, it is the only line terminator.

    The text is neither copied nor sorted: a first pass counts the lines in each input split, and the result is a
    second pass that applies those counts as offsets. Numbering is independent of how Spark splits the files.
    The exception is ``cache_scope``: when given, the lines are persisted to executor disks until the scope
    closes, so the files are read only once regardless of how often the result is used.

    ``known_files`` has columns from ``list_files``. Files that still match it and are older than every new
    or modified file are skipped without being opened. Pass an existing ``list_files`` result for ``path``
    as ``listing`` to avoid listing the files again.
    """
    scan = spark.read.text(path, recursiveFileLookup=True, lineSep=line_end)
    modified_at = F.col("_metadata.file_modification_time")
    if known_files is not None:
        listing = list_files(spark, path) if listing is None else listing
        changed_files = listing.join(known_files, known_files.columns, "left_anti")
        (cutoff_micros,) = changed_files.agg(
            F.unix_micros(F.min("received_at"))
        ).first()
        scan = scan.where(
            modified_at >= F.timestamp_micros(F.lit(cutoff_micros).cast("bigint"))
        )
    lines = _pin_input_splits(
        scan.select(
            F.col("_metadata.file_path").alias("_uri"),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.unix_micros(modified_at).alias("_modified"),
            F.monotonically_increasing_id().alias("_serial"),
            F.col("value").alias("line"),
        )
    )
    if cache_scope is not None:
        lines.persist(StorageLevel.DISK_ONLY)
        cache_scope.callback(lines.unpersist)
    monotonic_id = F.col("_serial")
    split_keys = ["_uri", "_split_start", "_modified"]
    split_counts = lines.groupBy(split_keys).agg(
        F.min(monotonic_id).alias("first"), F.count("*").alias("n")
    )
    split_offsets = _with_line_offsets(
        materialize(
            split_counts.withColumn("file_name", _relative_file_name(spark, path)),
            "splits",
        )
    )
    lines_with_offsets = join_lookup(
        lines, broadcast_if_small(split_offsets, "split-offsets"), split_keys, "left"
    )

    split_line_no = monotonic_id - F.col("first") + 1
    file_changed_error = F.raise_error(
        F.concat("_uri", F.lit(" or a file beside it changed while it was being read"))
    )
    split_line_no = F.when(
        split_line_no.between(1, F.col("n")), split_line_no
    ).otherwise(file_changed_error)
    return lines_with_offsets.select(
        (F.col("before") + split_line_no).alias("line_id"),
        "file_name",
        (F.col("before_in_file") + split_line_no).alias("line_no"),
        F.timestamp_micros("_modified").alias("received_at"),
        "line",
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_name``, ``size`` and ``received_at`` for non-empty files under ``path`` without opening them."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    # Coalesce because Spark partitions by file size as if reading the contents, leaving only a few rows per task.
    num_partitions = 1 + len(files._jdf.inputFiles()) // _FILES_LISTED_BY_A_TASK
    return (
        files.withColumn("_uri", F.col("_metadata.file_path"))
        .select(_relative_file_name(spark, path), "length", "modificationTime")
        .toDF("file_name", "size", "received_at")
        .coalesce(num_partitions)
    )


def _relative_file_name(spark: SparkSession, path: str) -> Column:
    """Return the decoded ``_uri`` path relative to ``path``, so files in a moved folder are not treated as new."""
    source = Folder(spark, path)
    base_folder = source.parent() if source.exists() and source.is_file() else source

    def decode_uri_path(uri: Column) -> Column:
        return F.url_decode(
            F.replace(F.parse_url(uri, F.lit("PATH")), F.lit("+"), F.lit("%2B"))
        )

    file_path = decode_uri_path(F.col("_uri"))
    prefix = decode_uri_path(F.lit(base_folder.uri().rstrip("/") + "/"))
    return F.when(
        file_path.startswith(prefix), F.substr(file_path, F.length(prefix) + 1)
    ).otherwise(file_path)


def _pin_input_splits(scan: DataFrame) -> DataFrame:
    """Keep the scan's partitioning stable across passes, even if settings or the executor count change.

    Planning the scan once as an RDD pins its input splits. The rows stay in the JVM.
    """
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )


def _with_line_offsets(splits: DataFrame) -> DataFrame:
    """Add line offsets as prefix sums of ``n`` in split order. The driver collects only one total per partition."""
    file_cumsum = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("_split_start")
    )
    partitioned_splits = splits.withColumn(
        "before_in_file", file_cumsum - F.col("n")
    ).repartitionByRange(*_SPLIT)
    partitioned_splits = materialize(
        partitioned_splits.withColumn("part", F.spark_partition_id()), "sorted-splits"
    )
    line_counts = dict(partitioned_splits.groupBy("part").sum("n").collect())
    offsets = accumulate(
        (
            line_counts.get(partition, 0)
            for partition in range(max(line_counts, default=0))
        ),
        initial=0,
    )
    partition_cumsum = F.sum("n").over(Window.partitionBy("part").orderBy(*_SPLIT))
    return partitioned_splits.withColumn(
        "before", F.lit(list(offsets))[F.col("part")] + partition_cumsum - F.col("n")
    )
