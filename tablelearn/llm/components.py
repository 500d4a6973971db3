"""Connected components of a link table by alternating large-star and small-star steps.

Every step is an aggregation and a join on the node, so links are never
gathered in one task or on the driver, and a node with many links is split
like any other skewed join key.  Each round cuts its lineage with a reliable
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.session import checkpoint_dir


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` of one orderable type.  Self
    links, repeated links and links with a null end are ignored.  Returns
    ``node`` and ``component`` for every node with a link to another node;
    nodes without one are not in the result.  An empty table gives an empty
    result.  Raises ``RuntimeError`` if the rounds do not converge.
    """
    checkpoint_dir(links.sparkSession)
    edges = _down(links.select("a", "b")).checkpoint()
    seen = _digest(edges)
    if not seen[0]:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    for _ in range(max_rounds):
        edges = _small_star(_large_star(edges)).checkpoint()
        digest = _digest(edges)
        if digest == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = digest
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def _down(pairs: DataFrame) -> DataFrame:
    """Distinct links from the greater node ``a`` to the smaller node ``b``."""
    return (pairs.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return _down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _down(moved.union(least.select("a", F.col("m").alias("b"))))


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum, to see when a round changes nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
