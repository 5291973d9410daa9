"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node, component` for every node of `a, b`: the smallest node that links lead to.

    Every round hangs the neighbours of each node on the smallest of them, first
    the larger neighbours, then the smaller ones.  Distances about halve, so
    long chains take few rounds, and a node with very many neighbours is only
    ever aggregated and joined, never gathered.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = larger.where("a <> b").distinct()
        smallest = hung.groupBy("a").agg(F.min("b").alias("least"))
        again = hung.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(again.union(smallest).where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
