"""Pack documents into fixed-length training sequences using shortest-pack-first histogram packing.

The packing plan uses only the histogram of chunk lengths (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021), so its size depends on the sequence length and not on the corpus.
It reserves slots such as "the 5th to 9th chunk of length 700"; chunks are joined to their slots by rank.

    chunks = tokenize_and_chunk(docs, tokenizer_path, end_id=2)
    sequences = assemble_sequences(pack(chunks))
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstats.functions.names import column
from haulstats.llm.ragged import RaggedArray
from haulstats.llm.tasks import map_batches, columns_except, slices, sanitize_text
from haulstats.llm.tokenizing import LibraryEncoder
from haulstats.storage.scratch import materialize

SEQUENCE_LENGTH = 4096

_TOKEN_DTYPE = np.dtype("<u4")


class Pattern(NamedTuple):
    """A layout shared by a number of ``sequences``. ``runs`` lists its (chunk length, count) pairs in order."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_chunks: int, num_sequences: int) -> "Pattern":
        """Return a pattern for ``num_sequences`` sequences, each with ``num_chunks`` more chunks of ``length``."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + num_chunks
        return Pattern(
            self.tokens + length * num_chunks, tuple(runs.items()), num_sequences
        )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the tokens into chunks of ``max_length`` plus a remainder.

    Returns the id, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian uint32). A null or empty text produces one chunk containing only ``end_id``.
    Every row is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(LibraryEncoder(tokenizer_path))

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slices(batches):
            doc_ids, texts = batch.columns
            token_ids = encoder.value.encode(texts)
            terminated = RaggedArray.from_sizes(
                np.insert(
                    token_ids.values.astype(_TOKEN_DTYPE), token_ids.bounds[1:], end_id
                ),
                token_ids.sizes + 1,
            )
            doc_indices = np.repeat(
                np.arange(len(terminated)), -(-terminated.sizes // max_length)
            )
            starts = (
                np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
            ) * max_length
            doc_lengths = terminated.sizes[doc_indices]
            lengths = np.minimum(doc_lengths - starts, max_length)
            yield [
                doc_ids.take(doc_indices),
                starts,
                lengths,
                doc_lengths,
                RaggedArray.from_sizes(terminated.values, lengths).to_binary(),
            ]

    texts = docs.select(column(id_column), sanitize_text(text_column).alias("ids"))
    chunk_schema = StructType.fromDDL(
        "start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return map_batches(
        texts, chunk_documents, StructType([texts.schema[0], *chunk_schema])
    )


def pack(
    chunks: DataFrame, max_length: int = SEQUENCE_LENGTH, id_column: str = "doc_id"
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``chunks`` must have the id, ``start`` and ``length`` columns. Raises ``ValueError`` if a length is null or
    not between 1 and ``max_length``. Other columns are materialized and shuffled once, and pass through unless
    their name collides with a new column. Chunks of equal length are placed in an order determined by id
    and start, independent of partitioning. Duplicate chunks each get their own position.
    """
    chunk_struct = F.struct(*columns_except(chunks, "sequence_id", "offset")).alias(
        "piece"
    )
    materialized = materialize(
        chunks.select("length", column(id_column).alias("id"), "start", chunk_struct),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, max_length), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {max_length}"
        )

    slots = chunks.sparkSession.createDataFrame(
        build_slot_table(shortest_pack_first(histogram, max_length))
    )
    band_widths = slots.where("first_rank = 0 AND band = 0").select(
        "length", "band_width"
    )
    ranked = _rank_within_length(materialized, histogram).join(
        F.broadcast(band_widths), "length"
    )
    banded = ranked.withColumn(
        "band", F.call_function("div", F.col("rank"), F.col("band_width"))
    )
    candidates = banded.join(F.broadcast(slots.drop("band_width")), ["length", "band"])
    rank_in_slot = F.col("rank") - F.col("first_rank")
    chunks_per_sequence = F.col("copies")
    return candidates.where(
        (rank_in_slot >= 0) & (rank_in_slot < F.col("sequences") * chunks_per_sequence)
    ).select(
        "piece.*",
        (
            F.col("first_sequence")
            + F.call_function("div", rank_in_slot, chunks_per_sequence)
        ).alias("sequence_id"),
        (
            F.col("first_offset") + rank_in_slot % chunks_per_sequence * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(
    packed: DataFrame, max_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack`` into one row per sequence: ``n_tokens``, chunk ``offsets`` and ``ids``.

    The ids are padded to ``max_length``, unless the token count is already a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(max_length).cast("int")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded = F.rpad(
        token_ids,
        padded_length * _TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def shortest_pack_first(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Assign chunks, longest first, to the shortest sequences, starting new sequences only when none has room.

    Each length splits at most one pattern or creates two, so there are at most ``2 * max_length`` patterns,
    each with fewer than ``sqrt(2 * max_length)`` runs.
    """
    empty, patterns = Pattern(0, (), 0), []
    for length in sorted(histogram, reverse=True):
        unassigned = histogram[length]
        while unassigned and patterns and patterns[0].tokens + length <= max_length:
            shortest = heapq.heappop(patterns)
            assigned = min(shortest.sequences, unassigned)
            heapq.heappush(patterns, shortest.extended(length, 1, assigned))
            if assigned < shortest.sequences:
                heapq.heappush(
                    patterns, shortest._replace(sequences=shortest.sequences - assigned)
                )
            unassigned -= assigned
        full_sequences, remainder = divmod(unassigned, max_length // length)
        if full_sequences:
            heapq.heappush(
                patterns, empty.extended(length, max_length // length, full_sequences)
            )
        if remainder:
            heapq.heappush(patterns, empty.extended(length, remainder, 1))
    return sorted(patterns, reverse=True)


def build_slot_table(patterns: Iterable[Pattern]) -> pa.Table:
    """Build a lookup table with a slot for each run of each pattern, covering the next rank range for its length.

    A common length can have hundreds of slots, so its ranks are split into that many equal-width bands. A slot
    has one row per ``band`` it overlaps, which limits the join to about two candidate slots per chunk.
    """
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, num_chunks in pattern.runs:
            slots.append(
                (
                    length,
                    next_rank[length],
                    num_chunks,
                    first_sequence,
                    pattern.sequences,
                    offset,
                )
            )
            next_rank[length] += num_chunks * pattern.sequences
            offset += num_chunks * length
        first_sequence += pattern.sequences

    rows = []
    slot_counts = Counter(length for length, *_ in slots)
    for slot in slots:
        length, first_rank, num_chunks, _, num_sequences, _ = slot
        band_width = -(-next_rank[length] // slot_counts[length])
        last_rank = first_rank + num_chunks * num_sequences - 1
        rows += [
            (*slot, band_width, band)
            for band in range(first_rank // band_width, last_rank // band_width + 1)
        ]
    column_names = [
        "length",
        "first_rank",
        "copies",
        "first_sequence",
        "sequences",
        "first_offset",
        "band_width",
        "band",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each chunk's zero-based ``rank`` among chunks of the same length.

    Chunks are ranked within shards, then offset by the cumulative size of the preceding shards. If the most
    common length has n chunks, neither step sorts more than about sqrt(n) rows per window partition.
    """
    shards_per_length = math.isqrt(max(histogram.values(), default=1))
    sharded = chunks.withColumn(
        "shard", F.pmod(F.xxhash64("id", "start"), F.lit(shards_per_length))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .withColumn("before", cumulative_count - F.col("count"))
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("id", "start")
    )
    return sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", F.col("before") + rank_in_shard - 1
    )
