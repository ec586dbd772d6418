"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.session import materialized


def _to_smallest(edges: DataFrame, own_side: str, keep: str) -> DataFrame:
    """Hang neighbours of each node onto the smallest of the node and its neighbours.

    ``edges`` are (u, v); a node's neighbourhood is read from ``own_side`` and ``keep`` filters
    the neighbours that move.
    """
    least = edges.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("_least"))
    least = least.select("_u", F.least("_u", "_least").alias("_least"))
    near = edges.join(least, F.col("u") == F.col("_u"))
    moved = near.filter(keep).select(F.col("v").alias("u"), F.col("_least").alias("v"))
    if own_side == "with_node":
        moved = moved.unionByName(least.select(F.col("_u").alias("u"), F.col("_least").alias("v")))
    return moved.filter("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node in ``links`` (a, b); the component is its smallest id.

    The number of rounds grows with the logarithm of the longest path. Each round works on at most
    as many edges as there are links, aggregates before it shuffles and is written to shared
    storage, so neither a long path nor a node with very many links overloads a task.
    """
    edges = materialized(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct(), "components"
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, "neighbours", "v > u")
        edges = materialized(_to_smallest(large, "with_node", "v < u"), "components")
        now = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("u", "v"), 24))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
