"""Sort-based exact text deduplication. Runs entirely in the JVM and never relies on hashes for equality.

1. Sampled boundaries split the normalised bytes into range partitions of roughly equal size.
2. A single shuffle and Spark's external sort make duplicate texts adjacent.
3. A row whose full content differs from the previous row starts a new run of duplicates.
4. A large duplicate group can span several partitions, so runs at partition boundaries are merged in a second pass.

Texts are duplicates if they are identical after ASCII lower-casing. Null text is treated as empty.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulstats.functions.names import column
from haulstats.operators.execution import compute_once
from haulstats.operators.joins import broadcast_if_small, join_lookup
from haulstats.storage.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]

_SAMPLES_PER_RANGE = 64
_ROWS_PER_RANGE = 100_000
_MAX_RANGES = 2**17
# A range key is a text prefix, a content hash to spread texts with the same prefix, and an id hash to salt duplicates.
_PREFIX_BYTES = 16
_CONTENT_BYTES = _PREFIX_BYTES + 8
_KEY_BYTES = _CONTENT_BYTES + 8


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``keep_id`` (the id retained for its group), ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row per group is ``kept``, even if rows repeat: the one with the smallest or largest id, with
    nulls ordered last. The digest is computed on the normalised text. Other columns are ignored.
    """
    df = docs.select(
        column(id_column).alias("id"),
        normalize_text(column(text_column)).alias("content"),
    )
    content = F.col("content")
    run_window = Window.partitionBy("range", "run")
    runs = _with_sorted_runs(df, content, keep).withColumns(
        {
            "digest": F.sha2(content, 256),
            "content": F.when(F.col("at_border") & F.col("starts_run"), content),
        }
    )
    first_id = F.max(F.when(F.col("starts_run"), F.col("id")))
    runs = materialize(
        runs.withColumns(
            {
                "first_id": first_id.over(run_window),
                "size": F.count("*").over(run_window),
            }
        ),
        "runs",
    )

    group_window = _duplicate_window(keep).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_runs = runs.where(content.isNotNull()).select(
        "range",
        "run",
        F.first("id").over(group_window).alias("keep_id"),
        F.sum("size").over(group_window).alias("group_size"),
        (F.row_number().over(_duplicate_window(keep)) == 1).alias("leads_group"),
    )
    return join_lookup(
        runs, broadcast_if_small(boundary_runs, "border-runs"), ["range", "run"], "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("keep_id", "first_id").alias("keep_id"),
        F.coalesce("group_size", "size").alias("group_size"),
        (F.col("starts_run") & F.coalesce("leads_group", F.lit(True))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all input columns regardless of their names."""
    df = docs.select(column(id_column).alias("id"), F.struct("*").alias("row"))
    content = normalize_text(F.col("row")[text_column])
    first_rows = materialize(
        _with_sorted_runs(df, content, keep)
        .where("starts_run")
        .select("id", "at_border", "row"),
        "kept",
    )
    boundary_rows = first_rows.where("at_border").withColumn("content", content)
    deduped_boundary_rows = boundary_rows.withColumn(
        "place", F.row_number().over(_duplicate_window(keep))
    ).where("place = 1")
    return (
        first_rows.where("NOT at_border")
        .select("row.*")
        .union(deduped_boundary_rows.select("row.*"))
    )


def normalize_text(text: Column) -> Column:
    """Lower-case only the ASCII letters in ``text`` and cast it to binary."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.coalesce(lowered, F.lit("")).cast("binary")


def _with_sorted_runs(df: DataFrame, content: Column, keep: KeepStrategy) -> DataFrame:
    """Range-partition and sort rows into runs of duplicates, each starting with the row to keep.

    Adds ``range``, ``run`` (numbered within the range), ``starts_run`` and ``at_border`` (the run may span ranges).
    """
    boundaries = _compute_range_boundaries(df, content)
    packed_boundaries = F.lit(b"".join(boundaries))
    key = F.col("key")
    range_id = F.col("range")

    def get_lower_bound(range_index: Column, width: int = _KEY_BYTES) -> Column:
        start = (range_index - 1) * _KEY_BYTES + 1
        return F.when(
            range_index.between(1, len(boundaries)),
            F.substring(packed_boundaries, start, width),
        )

    search_steps = F.lit(
        [2**power for power in range(len(boundaries).bit_length(), -1, -1)]
    )
    assigned_range = F.aggregate(
        search_steps,
        F.lit(0),
        lambda acc, step: F.when(
            get_lower_bound(acc + step) <= key, acc + step
        ).otherwise(acc),
    )
    boundary_prefixes = [
        get_lower_bound(index, _CONTENT_BYTES) for index in (range_id, range_id + 1)
    ]
    at_boundary = F.coalesce(
        F.substring(key, 1, _CONTENT_BYTES).isin(boundary_prefixes), F.lit(False)
    )
    partitioned = compute_once(
        compute_once(df, key=_range_key(content)), range=assigned_range
    )
    partitioned = (
        partitioned.withColumn("at_border", at_boundary)
        .drop("key")
        .repartitionById(len(boundaries) + 1, "range")
    )

    sort_window = Window.partitionBy("range").orderBy("content", _keep_order(keep))
    starts_run = ~F.lag("content").over(sort_window).eqNullSafe(F.col("content"))
    run_id = F.count_if("starts_run").over(
        sort_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumn("content", content)
        .withColumn("starts_run", starts_run)
        .withColumn("run", run_id)
    )


def _compute_range_boundaries(df: DataFrame, content: Column) -> list[bytes]:
    """Return the lower bound of every range except the first, balancing the ranges by sampled byte size.

    Targets one range per shuffle partition, or more if the ranges would otherwise be too large.
    """
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(max(num_partitions, row_count // _ROWS_PER_RANGE), _MAX_RANGES)
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(row_count, 1))
    row_bytes = F.length(content) + _KEY_BYTES
    sample = df.sample(fraction, seed=0).select(
        _range_key(content).alias("key"), row_bytes.alias("size")
    )
    byte_offset = F.sum("size").over(Window.orderBy("key")) - F.col("size")
    bucketed = sample.withColumn(
        "range",
        F.floor(byte_offset / F.sum("size").over(Window.partitionBy()) * num_ranges),
    )
    return sorted(
        bytes(key)
        for _, key in bucketed.where("range > 0")
        .groupBy("range")
        .agg(F.min("key"))
        .collect()
    )


def _range_key(content: Column) -> Column:
    hashes = [
        F.unhex(F.lpad(F.hex(F.xxhash64(value)), 16, "0"))
        for value in (content, F.col("id"))
    ]
    return F.concat(F.rpad(content, _PREFIX_BYTES, F.lit(b"\0")), *hashes)


def _keep_order(keep: KeepStrategy) -> Column:
    return {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("id")


def _duplicate_window(keep: KeepStrategy) -> WindowSpec:
    """Return the window for deduplicating the first rows of boundary runs. Each text has at most one per range."""
    return Window.partitionBy("content").orderBy(_keep_order(keep))
