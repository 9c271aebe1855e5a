"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import written


def smallest(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest neighbour of its node ``a``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) for all nodes of ``edges`` (a, b: long).

    Large-star and small-star steps in turn hang nodes below ever smaller
    ones until every component is a star. A step moves each edge once, so
    the table never grows, and its result is written, so lost executors cost
    one step at most. Edges from a node to itself are ignored; a node with
    no other edge is left out.
    """
    now = written(edges.select("a", "b").where("a <> b").distinct(), "edges")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = smallest(large)
        now = written(small.select("a", F.col("least").alias("b"))
                      .unionByName(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                      .distinct(), "stars")
        before, state = state, now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
