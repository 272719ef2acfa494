"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.session import stage


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """Each node's neighbours (``b`` of ``a``, both ways) point to the smallest of them and the node itself."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for each node of ``links`` (a, b).

    Alternates two steps until nothing changes: larger neighbours are linked to
    a node's smallest neighbour, then smaller ones are.  Links only ever move to
    smaller nodes, so the number of passes grows with the logarithm of the
    longest chain.  Each pass is written to shared storage; a node with very
    many links is reduced to its minimum before the shuffle.
    """
    current = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        pointed = _point_to_smallest(large)
        small = pointed.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        current = stage(small)
        seen = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == state:
            break
        state = seen
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
