"""Connected components using the alternating large-star/small-star algorithm.

Each step reconnects nodes to the minimum node in a neighbourhood until every component is a star rooted at
its minimum node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never
grows, even long chains converge in few iterations, and no task has to collect a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstats.operators.joins import join_lookup
from haulstats.storage.scratch import materialize


def connected_components(links: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Return ``id`` and ``component_id`` (the component's minimum id) for every node except that minimum.

    ``links`` is an edge list with two id columns. Direction, duplicates, self-loops and edges with a null are ignored.
    """
    valid_links = links.toDF("one", "other").where(F.col("one") != F.col("other"))
    edges = valid_links.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    for _ in range(max_iterations):
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges.toDF("id", "component_id")
        edges = _small_star(_large_star(edges))
    raise RuntimeError(f"the components did not settle in {max_iterations} rounds")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return join_lookup(edges, min_neighbours, ["high"]).select(
        child.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("high", "low")).alias("is_parent", "node")
    )
    role_count = F.sum(1 - F.col("is_parent")) + F.max("is_parent")
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .where("roles > 1")
        .count()
        == 0
    )
