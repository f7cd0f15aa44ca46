"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being its smallest reachable node.

    Nodes are longs. Links to itself and repeated links don't matter; rows with a null
    are left out. Every round links each node's neighbours to its smallest one, first
    those above the node, then those below, until only links to the smallest node are
    left. Counts and minima are combined before each shuffle, and rounds are
    checkpointed.
    """
    down = F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    links = freeze(links.where(F.col("a") != F.col("b")).select(*down).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(links.select("lo", "lo").distinct())
        state = now
        both = links.unionAll(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("low"))
        above = links.select(F.col("lo").alias("hi"), F.col("hi").alias("up")).join(least, "hi").select(F.col("up").alias("hi"), F.least("hi", "low").alias("lo"))
        links = above
        least = links.groupBy("hi").agg(F.min("lo").alias("low"))
        below = links.join(least, "hi").where(F.col("lo") != F.col("low")).select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        links = freeze(below.unionAll(least.select("hi", F.col("low").alias("lo"))).distinct())
