"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``links`` (``a``, ``b``) except those smallest ones.

    Each pass points all larger neighbours of a node, then all smaller ones, at the
    smallest of them, and ends when nothing changes; passes grow with the logarithm
    of the number of nodes. Neighbours are never gathered, only their minimum is.
    Links with a null end or from a node to itself are ignored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        pointed = large.join(least, "a")
        small = pointed.select("b", "least").union(pointed.select("a", "least")).toDF("a", "b").filter("a > b").distinct()
        edges = stored(small)
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
