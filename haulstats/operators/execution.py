"""Helpers for tuning query plans and parallelism. These optimizations do not affect results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_PARTITION_BYTES = 1024 * 1024
_MIN_TEXT_BYTES_PER_TASK = 128 * 1024
_SKETCH_SHARDS = 256


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters and projections do not recompute them.

    Catalyst pushes a predicate below ``withColumn`` by inlining the column's expression at every
    reference. It cannot push one below a generator, so the columns come from a single-row generator.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns),
        F.inline(F.array(computed))
    )


def filter_parseable(df: DataFrame, **parsed_columns: Column) -> DataFrame:
    """Add parsed columns, evaluating each once, and drop rows where any of them is null."""
    return compute_once(df, **parsed_columns).dropna(subset=list(parsed_columns))


def with_sketch_shard(df: DataFrame) -> DataFrame:
    """Add a ``shard`` column derived from the partition ID.

    Each task builds a partial sketch per group. Merging in two stages, within and then across shards,
    prevents a single task from receiving every partial sketch.
    """
    return df.withColumn("shard", F.spark_partition_id() % _SKETCH_SHARDS)


def ensure_parallelism(lines: DataFrame) -> DataFrame:
    """Repartition ``lines`` if it has so few input splits that most cores would be idle.

    Text compresses well, so even a small split can take seconds to parse. Large inputs and
    inputs of unknown size are returned unchanged, without a shuffle.
    """
    if lines.isStreaming:
        return lines
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(lines)
    num_tasks = min(num_cores, size_bytes // _MIN_TEXT_BYTES_PER_TASK)
    return (
        lines.repartition(num_tasks)
        if num_tasks > 2 * (1 + size_bytes // _MIN_SPLIT_BYTES)
        else lines
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the shuffle partition count for data that will be cached, which AQE does not coalesce."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max_partitions, 1 + _estimate_size_bytes(df) // _MIN_PARTITION_BYTES)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which is based on on-disk size for files and is very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
