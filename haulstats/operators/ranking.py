"""Per-group ranking, sampling and percentiles that avoid shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstats.operators.joins import join_lookup
from haulstats.storage.scratch import materialize


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Uses an aggregate to allow map-side reduction."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(payload, order_by).alias("last"))
        .select(*keys, "last.*")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    drop_copies: bool = False,
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, with their rank as ``place``.

    ``order_by`` must not produce ties, except between exact duplicates when ``drop_copies`` is set.

    Each partition first keeps its local top ``k`` per group, and only those candidates are ranked globally.
    Spark does this automatically for small ``k``. It is done explicitly for larger ``k``, and with
    ``drop_copies`` so that only the candidates need deduplicating.
    """

    def select_top_k(
        candidates: DataFrame, keys: Sequence[str], rank_expr: Column
    ) -> DataFrame:
        rank = rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("place", rank).where(F.col("place") <= k)

    if drop_copies or k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_top_k = select_top_k(
            df.withColumn("_task", F.spark_partition_id()),
            [*group_cols, "_task"],
            F.dense_rank(),
        )
        df = local_top_k.drop("_task", "place").distinct()
    return select_top_k(df, group_cols, F.row_number())


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], id_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` rows per group, adding the group's row count as ``population``.

    Rows are selected by a hash of their unique ID, so the sample is independent of partitioning and row order.
    """
    hash_order = [F.xxhash64(F.lit(seed), id_col), id_col]
    group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias("population"))
    return join_lookup(
        top_k_per_group(df, group_cols, hash_order, size).drop("place"),
        group_sizes,
        group_cols,
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the row count ``n`` and a column for each of ``quantiles`` per group, using linear interpolation.

    Spark's ``percentile`` holds all of a group's values in one task. This instead counts distinct values
    and range-partitions them into evenly sized slices. Slice totals identify the few slices containing a
    target rank, and only those are ranked row by row. Keys and values must not be null.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("copies"))
    partitioned = value_counts.repartitionByRange(*group_cols, value_col).withColumn(
        "slice", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "sorted-values")

    group_window = Window.partitionBy(*group_cols)
    slice_stats = partitioned.groupBy(*group_cols, "slice").agg(
        F.sum("copies").alias("size")
    )
    slice_stats = slice_stats.withColumns(
        {
            "n": F.sum("size").over(group_window),
            "before": F.sum("size").over(group_window.orderBy("slice")) - F.col("size"),
        }
    )
    target_ranks = {
        name: quantile * (F.col("n") - 1) for name, quantile in quantiles.items()
    }
    first_rank = F.col("before")
    last_rank = F.col("before") + F.col("size") - 1
    contains_target = [
        (F.ceil(rank) >= first_rank) & (F.floor(rank) <= last_rank)
        for rank in target_ranks.values()
    ]
    candidates = join_lookup(
        partitioned,
        slice_stats.where(reduce(or_, contains_target)),
        [*group_cols, "slice"],
    )

    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(value_col)
    ranked = candidates.withColumn(
        "through", F.col("before") + F.sum("copies").over(slice_window)
    )

    def interpolate(rank: Column) -> Column:
        lower = F.min(F.when(F.col("through") > F.floor(rank), F.col(value_col)))
        upper = F.min(F.when(F.col("through") > F.ceil(rank), F.col(value_col)))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return ranked.groupBy(*group_cols, "n").agg(
        *(interpolate(rank).alias(name) for name, rank in target_ranks.items())
    )
