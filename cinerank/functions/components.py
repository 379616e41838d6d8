"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.storage import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` holds pairs ``a, b`` in any order.  Every id is pointed at its
    smallest neighbour, first from above and then from below, until all ids of
    a component point at one; the number of rounds grows with the logarithm of
    the longest chain.  Returns ``id, component`` for the linked ids.
    """

    def point(pairs: DataFrame, larger: bool) -> DataFrame:
        near = pairs.select("a", "b")
        if larger:
            near = near.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        found = near.join(least, "a")
        if larger:
            return found.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        kept = found.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return kept.unionByName(least.select("a", F.col("least").alias("b"))).distinct()

    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = materialize(pairs, "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        pairs = materialize(point(point(pairs, True), False), "links")
    stars = pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
