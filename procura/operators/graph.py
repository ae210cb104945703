"""Connected components of a general graph by alternating stars.

Edges point from a node to a smaller one, its parent.  A *large star* step
links every child of a node to the smallest neighbour of that node; a *small
star* step links a node and all its parents to its smallest parent.  The
steps keep components intact and shorten paths quickly, so the number of
rounds grows with the logarithm of the longest chain, not with its length.

Every step is an aggregate and a join on node ids.  A hub with very many
neighbours is reduced to its minimum before the shuffle and joined with a
single row, which adaptive execution can split.  Each round is checkpointed
into the shared checkpoint folder, so a lost executor costs one round at
most; the driver sees only the count and a checksum of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.session import shared_folder


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(``node``, ``component``) for every node that has a link to another node.

    ``component`` is the smallest node reachable.  Repeated links, links in
    both directions and links of a node to itself are fine; links with a null
    end are ignored.  An empty table gives an empty result.
    """
    shared_folder(edges.sparkSession)
    links = edges.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("parent")
    ).filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") > F.col("parent")))
    links = links.distinct().checkpoint()
    seen = _checksum(links)
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = _checksum(links)
        if now == seen:
            return links.select("node", F.col("parent").alias("component"))
        seen = now


def _large_star(links: DataFrame) -> DataFrame:
    """Link every child of a node to the smallest neighbour of that node."""
    smallest = (
        links.select(F.col("node").alias("hub"), F.col("parent").alias("low"))
        .unionByName(links.select(F.col("parent").alias("hub"), F.col("parent").alias("low")))
        .groupBy("hub")
        .agg(F.min("low").alias("low"))
    )
    return links.join(smallest, links["parent"] == smallest["hub"]).select("node", F.col("low").alias("parent")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and all its parents to its smallest parent."""
    smallest = links.groupBy("node").agg(F.min("parent").alias("low"))
    others = (
        links.join(smallest, "node")
        .filter(F.col("parent") > F.col("low"))
        .select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    )
    return smallest.select("node", F.col("low").alias("parent")).unionByName(others).distinct()


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first())
