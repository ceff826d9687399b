"""Find near-duplicate embeddings with random-hyperplane LSH (Charikar, 2002), verified by cosine similarity.

Each hash table assigns a vector a signature with one sign bit per hyperplane. Two vectors at angle t agree
on a bit with probability 1 - t / pi, and form a candidate pair if their signatures match in any table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from haulstats.functions.names import column
from haulstats.llm.linking import (
    BLOCK_ROWS,
    SIGNATURE_BITS,
    LEAF_SCHEMA,
    ROUNDING_MARGIN,
    Similarity,
    build_leaf_columns,
    bucket_by_prefix,
    find_similarity_groups,
)
from haulstats.llm.ragged import RaggedArray
from haulstats.llm.tasks import map_batches, replace_column

# Each hash table has about 2 ** _EXTRA_HASH_BITS buckets per vector, so unrelated vectors rarely collide.
_EXTRA_HASH_BITS = 10
_DOT_PRODUCT_BATCH_SIZE = 2**22


@dataclass(frozen=True)
class CosineSimilarity(Similarity):
    """Matches vectors whose cosine similarity, computed in double precision, is at least ``threshold``.

    ``recall`` is the minimum probability of finding a pair exactly at the threshold, regardless of dataset size.
    """

    threshold: float = 0.95
    recall: float = 0.999
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def table_layout(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and hyperplanes per table needed for ``num_vectors`` vectors."""
        num_bits = min(num_vectors.bit_length() + _EXTRA_HASH_BITS, SIGNATURE_BITS)
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** num_bits
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob)),
            num_bits,
        )

    def describe(self, rows: DataFrame) -> DataFrame:
        def compute_digests(embeddings: pa.ListArray) -> list:
            digests = np.full(len(embeddings), None)
            for indices, vectors in _valid_vectors_by_dimension(embeddings):
                digests[indices] = list(map(xxh3_128_digest, vectors))
            return [embeddings.value_lengths(), digests]

        return replace_column(
            rows,
            "content",
            F.col("content"),
            compute_digests,
            "size bigint, digest binary",
        )

    def buckets(self, representatives: DataFrame, rows: DataFrame) -> DataFrame:
        num_tables, num_bits = self.table_layout(representatives.count())

        def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                for indices, vectors in _valid_vectors_by_dimension(batch["content"]):
                    ids = batch["id"].to_numpy()[indices]
                    planes = np.random.RandomState(self.seed).standard_normal(
                        (vectors.shape[1], num_tables * num_bits)
                    )
                    chunk_size = max(_DOT_PRODUCT_BATCH_SIZE // planes.shape[1], 1)
                    for start in range(0, len(ids), chunk_size):
                        sign_bits = (
                            vectors[start : start + chunk_size] @ planes > 0
                        ).reshape(-1, num_tables, num_bits)
                        yield build_leaf_columns(
                            _pack_signatures(sign_bits), ids[start : start + chunk_size]
                        )

        signatures = map_batches(
            rows.select("id", "content").dropna(subset="id"),
            compute_signatures,
            LEAF_SCHEMA,
        )
        return bucket_by_prefix(signatures, num_bits).join(
            representatives, "id", "left_semi"
        )

    def links(
        self, contents: list[list[float]], left: slice, right: slice
    ) -> np.ndarray:
        dims = np.array(list(map(len, contents)))
        padded = np.zeros((len(contents), dims.max()))
        padded[np.arange(dims.max()) < dims[:, None]] = np.concatenate(contents)
        vectors = _rescale_vectors(padded)
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
        return (cosines >= self.threshold) & (dims[left, None] == dims[right])

    def at_half_distance(self) -> Similarity:
        margin = ROUNDING_MARGIN * (1 - self.threshold)
        return replace(self, threshold=math.cos(math.acos(self.threshold) / 2) + margin)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    similarity: CosineSimilarity = CosineSimilarity(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``n_links`` (match count), ``component_id`` (minimum connected id) and ``kept`` for each integer id.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite element or a null id.
    Vectors of different dimensions never match each other. Rows with the same id are deduplicated to one
    row, using one of their vectors. Other columns are ignored.
    """
    content = F.coalesce(column(vector_column), F.array()).cast("array<double>")
    rows = vectors.select(
        column(id_column).cast("bigint").alias("id"), content.alias("content")
    )
    return find_similarity_groups(rows, similarity, block_rows).withColumnRenamed(
        "id", id_column
    )


def _valid_vectors_by_dimension(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group finite, non-zero vectors by dimension and yield each group's row indices and rescaled matrix."""
    rows = RaggedArray.from_sizes(
        embeddings.flatten().to_numpy(zero_copy_only=False),
        embeddings.value_lengths().to_numpy(),
    )
    for dim in set(rows.sizes.tolist()) - {0}:
        indices = np.flatnonzero(rows.sizes == dim)
        vectors = rows.values[rows.bounds[indices, None] + np.arange(dim)]
        valid_mask = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        yield indices[valid_mask], _rescale_vectors(vectors[valid_mask])


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, keeping its squared norm in range without rounding error."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _pack_signatures(sign_bits: np.ndarray) -> np.ndarray:
    """Pack the last axis of ``sign_bits`` into the most significant bits of 64-bit integers."""
    packed = np.packbits(sign_bits, axis=2)
    return np.pad(packed, [(0, 0), (0, 0), (0, 8 - packed.shape[2])]).view(">i8")[
        :, :, 0
    ]
