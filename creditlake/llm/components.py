"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), component being the smallest node.

    Each round links all neighbours of a node to the smallest of them, first the larger
    ones and then the smaller ones, until every node points to its component.  The number of
    rounds grows with the logarithm of the longest path.  The smallest neighbours are stored
    before they are joined, so Spark can split the join of a node with very many edges.
    """
    links = stored(_ordered(edges), "links")
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, keep=F.col("b") > F.col("a"))
        links = stored(_ordered(larger), "links")
        # In a row (a, b) b is now the larger node; its smaller neighbours are linked to their least.
        smaller = _to_smallest(links.select(F.col("b").alias("a"), F.col("a").alias("b")), keep=F.lit(True), own=True)
        links = stored(_ordered(smaller), "links")
        before, state = state, _fingerprint(links)
        if before == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )


def _to_smallest(neighbours: DataFrame, keep, own: bool = False) -> DataFrame:
    """Link each kept neighbour b of a (and a itself, if ``own``) to the least of a and its neighbours."""
    least = stored(neighbours.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
    out = neighbours.where(keep).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.unionByName(least.select("a", F.col("least").alias("b"))) if own else out


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges with a < b, without loops."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
