"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.session import checkpoint_root


def durable(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared checkpoint folder, with its lineage cut,
    so that a lost executor costs no recomputation of what came before."""
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return frame.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; ``component`` is
    the smallest node that can be reached.

    Rounds of large-star and small-star steps: each node hands its larger, then
    its smaller neighbours to its smallest neighbour, until only stars remain.
    A step is a pre-aggregated minimum per node and a join, so a node with very
    many neighbours never has to fit into one task. Nodes are longs.
    """
    edges = _ordered(links.select("a", "b"))
    edges = durable(edges)
    state = _signature(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        edges = _ordered(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = durable(_ordered(moved))
        before, state = state, _signature(edges)
        if state == before:
            break
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(members.select("component", "component").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Number and checksum of the links, to see whether a round changed any."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())
