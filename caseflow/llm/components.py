"""Connected components of a large set of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.tables import saved

PARTS = 1024


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _with_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` (``node``, ``other``) with the ``least`` other of each node.

    A single node may have most of the pairs, so they are dealt to parts: no task gets all of a
    node's pairs, only the least one of each part.
    """
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(PARTS)))
    parts = dealt.groupBy("node", "part").agg(F.min("other").alias("least"))
    least = parts.withColumn("least", F.min("least").over(Window.partitionBy("node")))
    return dealt.join(least, ["node", "part"]).select("node", "other", "least")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row (``node``, ``component``) per linked node: the smallest node it can reach.

    Alternates two steps until nothing changes: every node points its larger neighbours to its
    smallest one, then every node joins its smaller neighbours to the smallest of them. Paths
    shorten as fast as trees do, so the number of steps grows with the logarithm of the data.
    The smallest node of a component and links to null are left out.
    """
    edges = saved(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
        .where("node > component").where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct(),
        "links",
    )
    before = _signature(edges)
    while True:
        both = edges.union(edges.select("component", "node")).toDF("node", "other")
        larger = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
        joined = _with_least(larger)
        target = joined.select("node", F.col("least").alias("component"))
        moved = joined.where("other > least").select("other", "least")
        edges = saved(target.union(moved).distinct(), "links")
        after = _signature(edges)
        if after == before:
            return edges
        before = after
