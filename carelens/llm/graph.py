"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.frames import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``) to the smallest node it can reach: ``node``, ``component``.

    Alternates two steps until nothing changes: join each node's larger
    neighbours to its smallest one, then its smaller neighbours. Each step is a
    grouped minimum and a join, so no neighbourhood is ever gathered in one place.
    The minima are written before the join: Spark then knows their size and either
    broadcasts them or splits the edges of a node with very many neighbours.
    Nodes without an edge to another node are not returned.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")))
        large = saved(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = saved(large.groupBy("a").agg(F.min("b").alias("low")))
        lower = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(lower.unionByName(least.select("a", F.col("low").alias("b"))).distinct())
