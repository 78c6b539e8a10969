"""Connected components of a graph given by its edges, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.frames import saved


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of an edge.

    ``edges`` has columns ``a`` and ``b``. Each step hangs every node below
    the smallest node near it, first its larger neighbours, then its smaller
    ones, until each component is a star. Chains of any length shrink in a
    number of steps that grows with the logarithm of their length. Smallest
    neighbours come from an aggregate, so a node with very many edges is no
    single task's work. Merge joins keep the edges out of the driver's memory.
    Self-loops and nulls are ignored.
    """
    below = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = below.unionByName(below.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        parent = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(parent.hint("merge"), "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct())
        below = saved(small, "edges")
        seen = below.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = below.select(F.col("b").alias("node")).distinct()
    return below.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
