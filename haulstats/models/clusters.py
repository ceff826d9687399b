"""Deterministic k-means over shares, i.e. proportions between 0 and 1 that sum to 1.

MLlib samples its initial centroids per partition, so its clusters depend on the partitioning.
This implementation aggregates rows on a fixed grid, picks the best of several restarts on those aggregates,
and refines it with Lloyd's algorithm over all rows. Sums use decimals, so they are exact in any order.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from haulstats.storage.scratch import materialize

_GRID_CELLS = 10_000
_NUM_RESTARTS = 10


def cluster_shares(
    df: DataFrame,
    share_cols: Sequence[str],
    k: int,
    tolerance: float = 0.005,
    max_passes: int = 100,
) -> DataFrame:
    """Add a zero-based ``cluster`` id: ``k`` non-empty clusters, or one per distinct point if there are fewer.

    ``tolerance`` is the maximum fraction of rows that may be closer to another cluster's mean than to their own.
    """
    df = materialize(df, "shares")
    num_bins = int(_GRID_CELLS ** (1 / (len(share_cols) - 1)))
    cells = _collect_group_stats(
        df,
        share_cols,
        F.array(*(F.floor(F.col(name) * num_bins) for name in share_cols[1:])),
    )
    if not cells:
        return df.withColumn("cluster", F.lit(0))
    centroids = _init_centroids(
        _group_centroids(cells), np.array([cell["n"] for cell in cells]), k
    )

    prev_centroids = None
    for _ in range(max_passes):
        nearest = _nearest_centroid(share_cols, centroids)
        prev_cluster = (
            F.lit(None)
            if prev_centroids is None
            else _nearest_centroid(share_cols, prev_centroids)["cluster"]
        )
        clusters = _collect_group_stats(
            df,
            share_cols,
            nearest["cluster"],
            F.count_if(nearest["cluster"] != prev_cluster).alias("arrivals"),
            F.max(F.array(nearest["distance"], *share_cols)).alias("farthest"),
        )
        reassigned, total = (
            sum(cluster[name] for cluster in clusters) for name in ("arrivals", "n")
        )
        if prev_centroids is not None and reassigned <= tolerance * total:
            return df.withColumn("cluster", prev_cluster)
        seed_candidates = [
            cluster["farthest"] for cluster in clusters if cluster["mixed"]
        ]
        if len(clusters) < k and seed_candidates:
            # Seed a missing cluster with the point farthest from its centroid.
            prev_centroids = None
            centroids = np.vstack(
                [_group_centroids(clusters), max(seed_candidates)[1:]]
            )
        else:
            # Reassignments can be counted in the next pass only if every cluster keeps its id.
            prev_centroids = centroids if len(clusters) == len(centroids) else None
            centroids = _group_centroids(clusters)
    raise RuntimeError(f"the clusters have not settled after {max_passes} passes")


def _collect_group_stats(
    df: DataFrame, share_cols: Sequence[str], group_key: Column, *extra_aggs: Column
) -> list[Row]:
    """Collect one row of statistics per group to the driver, sorted by key. The number of groups must be bounded."""
    summary = df.groupBy(group_key.alias("group")).agg(
        F.count("*").alias("n"),
        F.array(
            *(F.sum(F.col(name).cast("decimal(21,20)")) for name in share_cols)
        ).alias("sums"),
        (F.array(*map(F.min, share_cols)) != F.array(*map(F.max, share_cols))).alias(
            "mixed"
        ),
        *extra_aggs,
    )
    return sorted(summary.collect())


def _group_centroids(groups: list[Row]) -> np.ndarray:
    return np.array(
        [[float(total / group["n"]) for total in group["sums"]] for group in groups]
    )


def _nearest_centroid(share_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and ``cluster`` id."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids.tolist()):
        deltas = [F.col(name) - value for name, value in zip(share_cols, centroid)]
        distance = sum(delta * delta for delta in deltas)
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(cluster_id).alias("cluster"))
        )
    return F.array_min(F.array(*candidates))


def _init_centroids(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-cost centroids from several seeded k-means++ runs on the weighted grid cells."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(30):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = np.array(
                [
                    np.average(points, 0, weights * (labels == label))
                    for label in np.unique(labels)
                ]
            )
        return centroids

    best = min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda c: weights @ squared_distances(c).min(axis=1),
    )
    return np.array(sorted(best.tolist(), reverse=True))
