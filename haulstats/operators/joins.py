"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstats.storage.folders import Folder
from haulstats.storage.scratch import scratch_folder

BROADCAST_LIMIT_SETTING = "spark.haulstats.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per key, allowing skewed partitions to be split.

    Adaptive query execution (AQE) splits a skewed join partition across tasks only if both sides come
    directly from a shuffle. If the lookup was just aggregated on the join keys, the join would reuse
    its partitioning and send a hot key to one task. Adding a hash of the keys to the join forces
    a separate shuffle of the lookup, and lets the sort compare numbers before strings.
    """
    key_hash = F.xxhash64(*join_keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def save_lookup(lookup: DataFrame, folder: Folder) -> None:
    """Write a lookup table that is typically small, such as one row per vehicle type.

    Compression and dictionary encoding are disabled so that on-disk size approximates in-memory size.
    """
    with folder.building() as staging:
        lookup.write.option("parquet.enable.dictionary", False).parquet(
            staging.path, compression="none"
        )


def load_lookup(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read a table written by ``save_lookup``, adding a broadcast hint if its size is within the limit.

    Larger tables fall back to the skew-aware shuffle join in ``join_lookup``.
    """
    return broadcast_within_limit(folder.read_table(schema), folder.size_in_bytes())


def broadcast_within_limit(lookup: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if its measured size is within the session's limit."""
    limit = int(
        lookup.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return F.broadcast(lookup) if size_in_bytes <= limit else lookup


def broadcast_if_small(lookup: DataFrame, label: str) -> DataFrame:
    """Materialize ``lookup`` to a scratch table and read it back with ``load_lookup``."""
    folder = scratch_folder(lookup.sparkSession, label)
    save_lookup(lookup, folder)
    return load_lookup(folder, lookup.schema)
