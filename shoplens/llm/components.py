"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import store


def components(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (a, b) with the least node they are connected to: node, component.

    Alternates two steps until nothing changes: every node links its higher
    neighbours to its lowest one, then its lower neighbours.  Stars remain,
    after a number of rounds that grows with the logarithm of the graph.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    current, seen = store(links, "links"), None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        higher = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = higher.groupBy("a").agg(F.min("b").alias("low"))
        lower = higher.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = store(lower.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
