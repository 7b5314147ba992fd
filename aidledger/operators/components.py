"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.sources.tables import stored


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for links ``a``, ``b``.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest neighbour, until each component is a star around its smallest
    node.  The number of links never grows, a node's neighbours are only ever
    reduced to their minimum, and each round is stored.  Smallest nodes
    themselves aren't listed.
    """
    a, b = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(links.where("a <> b").select(b.alias("node"), a.alias("root")).distinct(), "links")
    before = _checksum(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            both.where("root > node")
            .join(least, "node")
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
            .distinct()
        )
        large = stored(large, "links")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(small.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    return edges.withColumnRenamed("root", "component")
