"""Connected components of a graph stored as an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.sources.scratch import ScratchSpace


def _contract_stars(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Run one large-star and one small-star step over edges directed from a ``node`` to a smaller ``root``."""
    min_roots = scratch.table(edges.groupBy("node").agg(F.min("root").alias("lowest")))
    large_star_edges = scratch.table(
        edges.join(min_roots.withColumnRenamed("node", "root"), "root", "left")
        .select("node", F.coalesce("lowest", "root").alias("root"))
        .distinct()
    )
    min_roots = scratch.table(
        large_star_edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    neighbor_edges = (
        large_star_edges.join(min_roots, "node")
        .where("root <> lowest")
        .select("root", "lowest")
    )
    return scratch.table(
        min_roots.union(neighbor_edges).toDF("node", "root").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("max(points) = 1 AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` to the smallest id in its component, given edges directed to smaller ``root`` ids.

    The large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
    shortens paths geometrically, so even long chains converge in few iterations, and the edge count never grows.
    Both sides of every join are materialized, which lets Spark split the skewed partitions of high-degree nodes.
    Only the last iteration's scratch tables are kept.
    """
    scratch = ScratchSpace(edges.sparkSession)
    edges = scratch.table(edges.where("node <> root").distinct())
    while not _is_star_forest(edges):
        previous_scratch = scratch
        scratch = ScratchSpace(edges.sparkSession)
        edges = _contract_stars(edges, scratch)
        previous_scratch.remove()
    return edges
