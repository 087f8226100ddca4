"""Connected components of a graph given as an edge table, without collecting it.

Alternates two rewrites of the edges, each a grouping and a join: every node
links its larger neighbours, then its smaller ones, to the smallest node it
sees. The edges end as stars around the smallest node of each component, after
a number of steps that grows with the logarithm of the component's size. Each
step is written to the checkpoint folder, so a lost executor repeats one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.session import reliable_checkpoint


def _least(edges: DataFrame) -> DataFrame:
    """For each ``a`` the smallest of itself and the nodes ``b`` that it sees."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (``a``, ``b``: bigint); root is the smallest node reachable.

    Self-links and repeated edges do no harm, edges with a null are left out,
    and an empty table gives an empty one.
    """
    edges = reliable_checkpoint(edges.select("a", "b").dropna().distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _least(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = reliable_checkpoint(smaller.unionByName(least.withColumnRenamed("least", "b")).where("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("root"))
