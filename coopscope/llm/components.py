"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopscope.llm.tables import ScratchTables, lookup


def connected_components(pairs_df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return a materialized (node, root) table mapping each non-root id in `pairs_df` to its component's minimum id.

    The iteration count is logarithmic in the longest path length, and no step collects a whole component.
    """
    id_columns = pairs_df.columns
    directed_edges = pairs_df.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("root")
    )
    edges = scratch.store(directed_edges.where("node > root").distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges, previous_edges = (
                scratch.store(step(edges, scratch).distinct()),
                edges,
            )
            scratch.discard(previous_edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every id that points to a smaller id appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    return (
        endpoints.groupBy("id")
        .agg(F.expr("min(side) = 0 AND count(*) > 1 AS loose"))
        .where("loose")
        .count()
        == 0
    )


def _large_star(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Redirect each edge to the minimum id among its root and that root's neighbors."""
    endpoints = edges.select(F.explode(F.array("node", "root")).alias("id"), "root")
    min_roots = scratch.store(
        endpoints.groupBy("id").agg(
            F.min("root").alias("least"), F.count("*").alias("uses")
        )
    )
    return lookup(edges.withColumnRenamed("root", "id"), min_roots, "id").select(
        "node", F.col("least").alias("root")
    )


def _small_star(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    min_roots = scratch.store(
        edges.groupBy("node").agg(
            F.min("root").alias("least"), F.count("*").alias("uses")
        )
    )
    return lookup(edges, min_roots, "node").selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
