"""Connected components of a graph that fits no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import written


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Find the least node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``. Returns ``node`` and ``root`` for
    every node but the roots themselves. Each round hangs all neighbours of a
    node below its least neighbour, first the larger ones, then the smaller.
    The rounds end when nothing changes, after about the logarithm of the
    longest chain. Minima are taken per task before any shuffle, so a node with
    very many links is no single task's work."""
    edges = written(spark, links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.join(least, "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = written(spark, smaller.select(F.col("e.a").alias("a"), F.col("e.m").alias("b"))
                        .filter("a <> b").distinct(), "links")
