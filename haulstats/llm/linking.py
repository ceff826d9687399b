"""Shared near-duplicate detection logic: turns hash buckets into verified links and connected components.

Candidate pairs are never materialized as rows, and large groups are never truncated.

1. Exact duplicates are reduced to one representative.
2. Representatives that share buckets are grouped into neighbourhoods.
3. In a large neighbourhood, all members within half the distance threshold of the most central member form
   a clique by the triangle inequality. Their links are counted without pairwise comparison, so a huge group
   of near-duplicates takes linear time.
4. The remaining pairs are compared in tiles: one task compares two bounded-size blocks as a matrix. A
   representative is shuffled only to neighbourhoods it shares a bucket with, and every pair belongs to a single
   tile, so no link is counted twice. A tile returns one row per linked representative: a link count and a
   spanning tree edge.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstats.llm.components import connected_components
from haulstats.llm.tasks import map_batches, map_rows
from haulstats.operators.joins import broadcast_if_small, join_lookup
from haulstats.operators.ranking import get_latest_per_key
from haulstats.storage.scratch import materialize, temporary_table

LEAF_SCHEMA = "tree int, label bigint, id bigint"
SIGNATURE_BITS = 64
BLOCK_ROWS = 1024
# Safety margin against floating-point error when applying the triangle inequality.
ROUNDING_MARGIN = 1e-9

# Approximate maximum number of shingles or vector components per block.
_BLOCK_SIZE = 512 * 1024

Materializer = Callable[[DataFrame], DataFrame]


class Similarity(ABC):
    """A similarity measure and its candidate generation strategy."""

    @abstractmethod
    def describe(self, rows: DataFrame) -> DataFrame:
        """Replace ``content`` with its ``size``, its ``digest`` and any columns that ``buckets`` needs.

        Exact duplicates share a digest. The digest is null for content that cannot match anything.
        """

    @abstractmethod
    def buckets(self, representatives: DataFrame, rows: DataFrame) -> DataFrame:
        """Return ``bucket`` and ``id`` so that similar ``representatives`` (from ``describe``) share a bucket."""

    @abstractmethod
    def links(self, contents: list, left: slice, right: slice) -> np.ndarray:
        """Return an exact mask of the ``contents[left]`` by ``contents[right]`` pairs that meet the threshold."""

    @abstractmethod
    def at_half_distance(self) -> "Similarity":
        """Return a stricter measure: two items it links to a third are guaranteed to be linked by this measure."""


def find_similarity_groups(
    rows: DataFrame, similarity: Similarity, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Group ``rows`` by similar ``content`` and return ``n_links``, ``component_id`` and ``kept`` per ``id``.

    Rows are deduplicated by id, using the content hash as a tiebreaker. A null id is never linked.
    """
    rows = rows.withColumn("variant", F.xxhash64("content"))
    with ExitStack() as temp_tables:

        def materialize_temp(df: DataFrame) -> DataFrame:
            return temp_tables.enter_context(temporary_table(df, "linking"))

        features = get_latest_per_key(similarity.describe(rows), ["id"], "variant")
        features = materialize_temp(
            features.withColumn(
                "digest", F.when(F.col("id").isNotNull(), F.col("digest"))
            )
        )
        first_row = F.min_by(F.struct(*features.drop("digest").columns), "id").alias(
            "first"
        )
        digest_groups = (
            features.dropna(subset="digest")
            .groupBy("digest")
            .agg(first_row, F.count("*").alias("copies"))
        )
        representatives = materialize_temp(
            digest_groups.select("digest", "copies", "first.*")
        )

        bucket_members = materialize_temp(similarity.buckets(representatives, rows))
        anchored = materialize_temp(
            _assign_anchors(
                bucket_members, representatives, block_rows, materialize_temp
            )
        )
        assignments = materialize_temp(
            _assign_groups(_with_cliques(anchored, rows, similarity, materialize_temp))
        )
        link_results = materialize_temp(
            _compare_tiles(
                rows, _find_candidate_groups(bucket_members, assignments), similarity
            ).union(_count_clique_links(assignments))
        )
        return materialize(
            _build_group_report(features, representatives, link_results), "groups"
        )


def bucket_by_prefix(leaves: DataFrame, prefix_bits: int) -> DataFrame:
    """Return ``bucket`` and ``id`` for leaves whose label shares its first ``prefix_bits`` with another in the tree.

    Sorting a tree's leaves by label flattens its prefix trie: every subtree is contiguous, and a leaf is
    adjacent to its longest prefix match. Also sorting by id spreads a skewed subtree across tasks. Leaves
    at batch boundaries are always kept, since their neighbour may be in another batch.
    """
    shift = np.uint64(SIGNATURE_BITS - prefix_bits)

    def filter_prefix_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            trees = batch["tree"].to_numpy()
            prefixes = batch["label"].to_numpy().view(np.uint64) >> shift
            same_prefix = np.concatenate(
                [
                    [True],
                    (trees[1:] == trees[:-1]) & (prefixes[1:] == prefixes[:-1]),
                    [True],
                ]
            )
            has_match = same_prefix[1:] | same_prefix[:-1]
            yield [
                trees[has_match],
                prefixes[has_match].view(np.int64),
                batch["id"].filter(has_match),
            ]

    sort_keys = ["tree", "label", "id"]
    matched = map_batches(
        leaves.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        filter_prefix_matches,
        LEAF_SCHEMA,
    )
    return matched.select(F.xxhash64("tree", "label").alias("bucket"), "id")


def build_leaf_columns(labels: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """Flatten a label matrix (one row per id, one column per tree) into the columns of ``LEAF_SCHEMA``."""
    num_rows, num_trees = labels.shape
    return [
        np.tile(np.arange(num_trees, dtype=np.int32), num_rows),
        labels.astype(np.int64).ravel(),
        np.repeat(ids, num_trees),
    ]


def _assign_anchors(
    bucket_members: DataFrame,
    representatives: DataFrame,
    block_rows: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return representatives that share a bucket, with their neighbourhood ``anchor`` and ``share`` of a block.

    The choice of anchors does not affect correctness. Two hops to the neighbour with the smallest id hash keep
    most neighbours together and map a large bucket to only a few anchors, regardless of how ids were assigned.
    """
    hashed_id = F.xxhash64("id")
    bucket_stats = bucket_members.groupBy("bucket").agg(
        F.min(hashed_id).alias("mate"), F.count("*").alias("members")
    )
    neighbours = join_lookup(
        bucket_members, bucket_stats.where("members > 1"), ["bucket"]
    )
    neighbours = materialize_temp(
        neighbours.groupBy("id").agg(
            F.min("mate").alias("mate"), F.sum("members").alias("centrality")
        )
    )
    anchored = join_lookup(
        neighbours,
        neighbours.select(hashed_id, "mate").toDF("mate", "anchor"),
        ["mate"],
    )
    block_fraction = F.greatest(
        F.col("size") / _BLOCK_SIZE, F.lit(1 / block_rows)
    ).alias("share")
    return anchored.join(
        representatives.select("id", "variant", "copies", block_fraction), "id"
    )


def _with_cliques(
    anchored: DataFrame,
    rows: DataFrame,
    similarity: Similarity,
    materialize_temp: Materializer,
) -> DataFrame:
    """Add ``in_clique``: true within half the distance threshold of a multi-block neighbourhood's pivot."""
    most_central = F.max(F.struct("centrality", "id", "variant")).alias("pivot")
    large_neighbourhoods = materialize_temp(
        anchored.groupBy("anchor")
        .agg(most_central, F.sum("share").alias("blocks"))
        .where("blocks > 1")
    )
    if large_neighbourhoods.isEmpty():
        return anchored.withColumn("in_clique", F.lit(False))
    strict_similarity = similarity.at_half_distance()

    def compare_to_pivot(pairs: Iterator[tuple]) -> Iterator[tuple[int, bool]]:
        for member_id, *contents in pairs:
            yield member_id, bool(
                strict_similarity.links(contents, slice(0, 1), slice(1, 2)).all()
            )

    pivots = _with_content(
        large_neighbourhoods.select("anchor", "pivot.id", "pivot.variant"), rows
    )
    pivots = broadcast_if_small(
        pivots.select("anchor", F.col("content").alias("pivot")).distinct(), "pivots"
    )
    candidates = join_lookup(
        anchored, large_neighbourhoods, ["anchor"], "left_semi"
    ).select("anchor", "id", "variant")
    pairs = join_lookup(_with_content(candidates, rows), pivots, ["anchor"]).select(
        "id", "content", "pivot"
    )
    clique_flags = materialize_temp(
        map_rows(pairs, compare_to_pivot, "id bigint, in_clique boolean").distinct()
    )
    return anchored.join(clique_flags, "id", "left").fillna({"in_clique": False})


def _assign_groups(anchored: DataFrame) -> DataFrame:
    """Assign each representative a ``group`` (a clique or the rest of a neighbourhood) and add the group totals."""
    group_stats = anchored.groupBy("anchor", "in_clique").agg(
        F.ceil(F.sum("share")).alias("blocks"),
        F.sum("copies").alias("group_rows"),
        F.min("id").alias("group_root"),
    )
    group = F.struct("anchor", "in_clique", "blocks").alias("group")
    return join_lookup(anchored, group_stats, ["anchor", "in_clique"]).select(
        "id", "variant", "copies", group, "group_rows", "group_root"
    )


def _count_clique_links(assignments: DataFrame) -> DataFrame:
    return assignments.where(F.col("group.in_clique")).select(
        "id", F.col("group_rows") - F.col("copies"), "group_root"
    )


def _find_candidate_groups(
    bucket_members: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return each representative with its ``partners``: its own group and every group it shares a bucket with."""
    bucket_groups = (
        bucket_members.join(assignments, "id")
        .groupBy("bucket")
        .agg(F.collect_set("group").alias("met"))
    )
    groups_by_id = join_lookup(
        bucket_members, bucket_groups.where(F.size("met") > 1), ["bucket"]
    ).groupBy("id")
    groups_by_id = groups_by_id.agg(
        F.array_distinct(F.flatten(F.collect_list("met"))).alias("met")
    )
    candidate_groups = F.coalesce("met", F.array("group")).alias("partners")
    return assignments.join(groups_by_id, "id", "left").select(
        "id", "variant", "copies", "group", candidate_groups
    )


def _with_content(keys_df: DataFrame, rows: DataFrame) -> DataFrame:
    return join_lookup(
        rows, broadcast_if_small(keys_df, "wanted-rows"), ["id", "variant"]
    )


def _compare_tiles(
    rows: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    group, partner = F.col("group"), F.col("partner")
    exploded = (
        _with_content(candidates, rows)
        .withColumn("partner", F.explode("partners"))
        .where((partner != group) | ~group["in_clique"])
        .withColumn(
            "partner_block", F.explode(F.sequence(F.lit(0), partner["blocks"] - 1))
        )
    )
    own_block_id = F.xxhash64(group, F.pmod(F.xxhash64("id"), group["blocks"]))
    partner_block_id = F.xxhash64(partner, "partner_block")
    tiles = exploded.select(
        F.least(own_block_id, partner_block_id).alias("left_block"),
        F.greatest(own_block_id, partner_block_id).alias("right_block"),
        own_block_id.alias("block"),
        "id",
        "copies",
        "content",
    )
    tiles = tiles.repartition("left_block", "right_block").sortWithinPartitions(
        *tiles.columns[:4]
    )
    return map_rows(
        tiles,
        partial(_find_tile_links, similarity),
        "id bigint, links bigint, root bigint",
    )


def _find_tile_links(
    similarity: Similarity, rows: Iterator[tuple]
) -> Iterator[tuple[int, int, int]]:
    """Yield each linked representative's id, link count (including duplicates) and component root, per tile."""
    for (left_block, right_block), tile in groupby(rows, itemgetter(0, 1)):
        _, _, blocks, ids, copies, contents = zip(
            *(next(duplicates) for _, duplicates in groupby(tile, itemgetter(3)))
        )
        if len(ids) < 2:
            continue
        left = slice(0, blocks.count(left_block))
        right = left if left_block == right_block else slice(left.stop, len(ids))
        adjacency = np.zeros((len(ids), len(ids)), bool)
        adjacency[left, right] = similarity.links(list(contents), left, right)
        adjacency = np.triu(adjacency, 1)
        adjacency |= adjacency.T
        link_counts, roots = adjacency @ np.array(copies), _find_component_roots(
            adjacency
        )
        yield from (
            (ids[i], int(link_counts[i]), ids[roots[i]])
            for i in np.flatnonzero(link_counts)
        )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _build_group_report(
    features: DataFrame, representatives: DataFrame, link_results: DataFrame
) -> DataFrame:
    link_counts = link_results.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(link_results.select("id", "root"))
    digest_groups = (
        representatives.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "id")
    return join_lookup(
        features, digest_groups.where("n_links > 0"), ["digest"], "left"
    ).select(
        "id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
