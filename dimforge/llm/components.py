"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.storage import stored


def connect(links: DataFrame) -> DataFrame:
    """``item, component`` for every end of a link ``a, b``; a component is named by its smallest item.

    Each round links every item to the smallest item among itself and its
    neighbours, first from its larger neighbours and then from its smaller
    ones, until nothing changes: every component is then a star around its
    smallest item. Long chains halve with each round. Every round is written
    to the session's shared work folder, so lost executors cost one round.
    """
    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        """Of each item, link the larger (or other) neighbours to the smallest of it and all of them."""
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = ends.join(least, "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        return moved.where("a > b").distinct()

    def fingerprint(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    seen = fingerprint(edges)
    while True:
        edges = stored(stars(stars(edges, larger=True), larger=False), "links")
        now = fingerprint(edges)
        if now == seen:
            break
        seen = now
    stars_found = edges.select(F.col("a").alias("item"), F.col("b").alias("component"))
    return stars_found.unionByName(edges.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct())
