"""Connected components of a graph of any size, by alternating stars.

Each round links every node's larger neighbours to its smallest one (large
star), then its smaller neighbours and itself to the smallest (small star),
until each component is one star around its smallest node. Only minima are
grouped, so a node with very many neighbours is no large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.staging import Staging


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """``edges`` have ``a`` > ``b``; so have the edges returned."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = around.join(least, "a")
    if large:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def connected(links: DataFrame, staging: Staging) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for each node of ``links`` (``a``, ``b``).

    The smallest node of each component is left out, as are nodes without links.
    """
    edges = staging.keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = staging.keep(_star(_star(edges, large=True), large=False))
