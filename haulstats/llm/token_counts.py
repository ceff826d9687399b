"""Count tokens per document in flat token files, which have no index, only an end-of-document token.

Tasks scan blocks of the files for that token, with one vectorised comparison per block. A prefix scan
over the block summaries then gives each block the number of preceding documents and the start offset of
the document that continues into it, however many blocks that spans. Token data is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstats.llm.task_files import list_file_ranges, open_file, repartition_by_bytes
from haulstats.llm.tasks import map_batches
from haulstats.operators.joins import broadcast_if_small, join_lookup
from haulstats.storage.scratch import materialize

_BLOCK_SCHEMA = "file string, size bigint, first_token bigint, found int, resume_at bigint, separators array<int>"


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Return one row per document in the files under ``path``, which contain raw token ids of NumPy type ``dtype``.

    Returns ``file``, ``doc_no`` (zero-based per file), ``start`` (token offset in the file), ``n_tokens``
    (excluding ``end_id``) and ``ended``. Two consecutive ``end_id`` tokens delimit an empty document. Any data
    after a file's last ``end_id`` is a document with ``ended`` set to false; a truncated final token is not
    counted. Empty files contain no documents.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= end_id <= np.iinfo(token_dtype).max:
        raise ValueError(f"{end_id} is no id of the type {token_dtype}")

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            with open_file(block["file"]) as stream:
                content = stream.read_at(block["end"] - block["start"], block["start"])
            tokens = np.frombuffer(
                content,
                token_dtype,
                (block["end"] - block["start"]) // token_dtype.itemsize,
            )
            separators = np.flatnonzero(tokens == end_id).astype(np.int32)
            first_token = block["start"] // token_dtype.itemsize
            next_doc_start = (
                first_token + int(separators[-1]) + 1 if len(separators) else None
            )
            yield [
                [block["file"]],
                [block["size"]],
                [first_token],
                [len(separators)],
                [next_doc_start],
                [separators],
            ]

    ranges = repartition_by_bytes(
        list_file_ranges(spark, path, block_tokens * token_dtype.itemsize)
    )
    blocks = materialize(
        map_batches(ranges, find_separators, _BLOCK_SCHEMA), "separators"
    )
    return _terminated_documents(blocks).unionByName(
        _unterminated_documents(blocks, token_dtype.itemsize)
    )


def _terminated_documents(blocks: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first_token")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "file",
        "first_token",
        F.zeroifnull(F.sum("found").over(preceding_window)).alias("docs_before"),
        F.zeroifnull(F.max("resume_at").over(preceding_window)).alias("open_since"),
    )
    blocks_with_offsets = join_lookup(
        blocks,
        broadcast_if_small(block_offsets, "block-carries"),
        ["file", "first_token"],
    )
    previous_separators = F.slice(
        F.array_prepend("separators", F.lit(None)), 1, F.col("found")
    )
    spans = blocks_with_offsets.withColumn("previous", previous_separators).select(
        *block_offsets.columns,
        F.posexplode(F.arrays_zip("previous", "separators")).alias("place", "span"),
    )
    start = F.coalesce(F.col("first_token") + F.col("span.previous") + 1, "open_since")
    return spans.select(
        "file",
        (F.col("docs_before") + F.col("place")).alias("doc_no"),
        start.alias("start"),
        (F.col("first_token") + F.col("span.separators") - start).alias("n_tokens"),
        F.lit(True).alias("ended"),
    )


def _unterminated_documents(blocks: DataFrame, bytes_per_token: int) -> DataFrame:
    files = blocks.groupBy("file", "size").agg(
        F.sum("found").alias("doc_no"), F.zeroifnull(F.max("resume_at")).alias("start")
    )
    n_tokens = F.call_function("div", F.col("size"), F.lit(bytes_per_token)) - F.col(
        "start"
    )
    return files.where(F.col("size") > F.col("start") * bytes_per_token).select(
        "file",
        "doc_no",
        "start",
        n_tokens.alias("n_tokens"),
        F.lit(False).alias("ended"),
    )
