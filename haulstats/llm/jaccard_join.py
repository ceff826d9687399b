"""Near-duplicate detection: a Jaccard similarity self-join on word shingles, using a MinHash LSH forest.

Each tree assigns a text a signature of eight MinHash digits and keeps the signatures sorted, as a prefix
trie (Bawa et al., "LSH Forest", 2005). Two texts are a candidate pair if their signatures share a prefix in any
tree. The required prefix starts at full length and is shortened until the forest reaches the target recall
on the input corpus. Every candidate pair is then verified against its full shingle sets.
"""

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
from haulstats.llm.tasks import map_batches, replace_column, sanitize_text
from haulstats.llm.words import shingle_hashes, word_hashes
from haulstats.operators.joins import broadcast_if_small, join_lookup

_DIGIT_BITS = 8
_DEPTH = SIGNATURE_BITS // _DIGIT_BITS
# Only shingles in more than this fraction of a tile's texts use the dense matrix product, which bounds the matrix size.
_DENSITY_THRESHOLD = 1 / 16


@dataclass(frozen=True)
class ShingleJaccard(Similarity):
    """Match texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is lower-cased and split on whitespace. ``recall`` is the minimum probability of finding a pair exactly
    at the threshold. Using more ``trees`` achieves it with longer prefixes, and so fewer false positive candidates.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.9999
    trees: int = 32
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.words > 0
            and self.expected_recall(1) >= self.recall
        ):
            raise ValueError(
                f"{self} needs a threshold in (0, 1], a word per shingle, and enough trees for its recall"
            )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a ``depth``-digit prefix in at least one tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def describe(self, df: DataFrame) -> DataFrame:
        schema = "size bigint, digest binary, labels binary"
        return replace_column(df, "content", F.col("content"), self._sign, schema)

    def buckets(self, representatives: DataFrame, df: DataFrame) -> DataFrame:
        def build_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                signatures = RaggedArray.from_binary(
                    batch["labels"], ">i8"
                ).values.reshape(batch.num_rows, -1)
                yield build_leaf_columns(signatures[:, 1:], batch["id"].to_numpy())

        forest = map_batches(
            representatives.select("id", "labels"), build_leaves, LEAF_SCHEMA
        )
        return bucket_by_prefix(
            forest, self.matching_depth(representatives) * _DIGIT_BITS
        )

    def matching_depth(self, representatives: DataFrame) -> int:
        """Shorten the prefix until both the expected and the measured recall reach the target.

        Hash collisions are correlated across similar texts, so recall on a corpus can be lower than expected.
        It is therefore also measured on the similar pairs that are adjacent in an extra, held-out tree.
        """
        held_out_trie = (
            representatives.select("labels")
            .repartitionByRange("labels")
            .sortWithinPartitions("labels")
        )
        match_depths = map_batches(held_out_trie, self._longest_matches, "depth int")
        pair_counts = dict(match_depths.groupBy("depth").count().collect())
        matched_count = 0
        for depth in range(_DEPTH, 1, -1):
            matched_count += pair_counts.get(depth, 0)
            if self.expected_recall(
                depth
            ) >= self.recall and matched_count >= self.recall * sum(
                pair_counts.values()
            ):
                return depth
        return 1

    def links(self, contents: list[str], left: slice, right: slice) -> np.ndarray:
        shingle_sets = shingle_hashes(
            word_hashes(pa.array(contents)), self.words
        ).distinct()
        intersections = _intersection_sizes(shingle_sets, left, right)
        return (
            intersections
            / (
                shingle_sets.sizes[left, None]
                + shingle_sets.sizes[right]
                - intersections
            )
            >= self.threshold
        )

    def at_half_distance(self) -> Similarity:
        return replace(
            self, threshold=min((1 + self.threshold) / 2 + ROUNDING_MARGIN, 1)
        )

    def _sign(self, texts: pa.Array) -> list:
        """Compute each text's shingle count, shingle digest and MinHash signatures (held-out tree first)."""
        shingles = shingle_hashes(word_hashes(texts), self.words)
        has_words = shingles.sizes > 0
        starts = shingles.bounds[:-1][has_words]
        # Multiplying by an odd number permutes the odd uint32 values. A minimum's middle bits are uniformly distributed.
        odd_hashes = shingles.values.astype(np.uint32) | 1
        multipliers = (
            np.random.RandomState(self.seed).randint(
                2**32, size=(self.trees + 1) * _DEPTH, dtype=np.uint32
            )
            | 1
        )
        permuted = np.empty_like(odd_hashes)
        digits = np.zeros((len(texts), len(multipliers)), np.uint8)
        for index, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                np.multiply(odd_hashes, multiplier, out=permuted), starts
            )
            digits[has_words, index] = (min_hashes >> 1).astype(np.uint8)
        digests = [xxh3_128_digest(row) if len(row) else None for row in shingles]
        return [shingles.sizes, digests, list(map(bytes, digits))]

    def _longest_matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield the longest common prefix length for adjacent rows whose estimated similarity meets the threshold.

        The maximum is taken over all trees except the held-out one.
        """
        for batch in batches:
            digits = RaggedArray.from_binary(batch["labels"]).values.reshape(
                batch.num_rows, -1, _DEPTH
            )[:, 1:]
            digit_matches = digits[1:] == digits[:-1]
            similar_pairs = digit_matches[
                digit_matches.mean(axis=(1, 2)) >= self.threshold
            ]
            yield [
                np.logical_and.accumulate(similar_pairs, axis=2).sum(axis=2).max(axis=1)
            ]


def jaccard_join(
    docs: DataFrame,
    similarity: ShingleJaccard = ShingleJaccard(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate documents, returning ``n_links``, ``class_id`` and ``kept`` for each integer id.

    ``n_links`` counts matches with other documents; ``class_id`` is the smallest id in the connected component.
    A text shorter than the shingle size is a single shingle. Null texts, texts without words and null ids never
    match. Rows that share an id produce one row, based on one of their texts. Other columns are ignored.
    """
    df = docs.select(
        column(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("content"),
    )
    return find_similarity_groups(df, similarity, block_rows).toDF(
        id_column, "n_links", "class_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleJaccard = ShingleJaccard(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the unchanged rows for the ids that ``jaccard_join`` keeps: the smallest in each connected component."""
    groups = jaccard_join(docs, similarity, id_column, text_column).toDF(
        "id", "n_links", "class_id", "kept"
    )
    duplicate_ids = broadcast_if_small(
        groups.where("NOT kept").select("id"), "near-copies"
    )
    df = docs.select(
        column(id_column).cast("bigint").alias("id"), F.struct("*").alias("row")
    )
    return join_lookup(df, duplicate_ids, ["id"], "left_anti").select("row.*")


def _intersection_sizes(sets: RaggedArray, left: slice, right: slice) -> np.ndarray:
    """Return pairwise intersection sizes between ``sets[left]`` and ``sets[right]``. Self-pairs may be undercounted."""
    _, codes, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    encoded_sets = RaggedArray(codes, sets.bounds)
    is_common = doc_freqs > max(1, _DENSITY_THRESHOLD * len(sets))
    common = encoded_sets.where(is_common[codes])
    rare = encoded_sets.where((~is_common & (doc_freqs > 1))[codes])

    exact_dtype = np.float32 if len(doc_freqs) < 2**24 else np.float64
    membership = np.zeros((len(sets), is_common.sum()), exact_dtype)
    membership[common.owners(), np.cumsum(is_common)[common.values] - 1] = 1
    intersections = (membership[left] @ membership[right].T).astype(np.int64)

    right_span = slice(rare.bounds[right.start], rare.bounds[right.stop])
    right_values = rare.values[right_span]
    right_rows = rare.owners()[right_span] - right.start
    in_left_set = np.zeros(len(doc_freqs), bool)
    for counts, left_values in zip(intersections, list(rare)[left]):
        if len(left_values):
            in_left_set[left_values] = True
            counts += np.bincount(
                right_rows[in_left_set[right_values]], minlength=len(counts)
            )
            in_left_set[left_values] = False
    return intersections
