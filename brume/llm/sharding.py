"""Assign documents to shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a hash of the document, scaled by the child's
weight, and the smallest draw wins. A child's share of documents equals its
share of weight. When one child's weight changes, the other children's draws
stay, so documents move only into or out of that child's subtree.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: region -> rack -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]

#: Parts into which the rows of a shard are dealt to number them.
PARTS = 64


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal weights; shards are numbered from 0."""
    return {f"region{r}": {f"rack{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)}
                           for k in range(racks)} for r in range(regions)}


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    All weights on other paths stay, so the only documents that move are those
    that the new shard takes.
    """
    number = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"region{len(tree)}": {"rack0": {number: weight}}}


def _children(tree: Tree) -> dict[str, list[dict]]:
    """The children of each node, by path, with their paths and weights."""
    out: dict[str, list[dict]] = {}

    def weigh(path: str, node) -> float:
        if not isinstance(node, dict):
            return float(node)
        out[path] = [{"path": f"{path}/{name}", "weight": weigh(f"{path}/{name}", child)} for name, child in node.items()]
        return sum(child["weight"] for child in out[path])

    weigh("", tree)
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of a key: the winner among regions, then racks, then shards.

    The draw is an exponential race: -ln(u) / weight, with u in (0, 1] from a
    hash of the key and the child's path.
    """
    nodes = F.from_json(F.lit(json.dumps(_children(tree))), "map<string, array<struct<path: string, weight: double>>>")

    def draw(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + 1) / F.lit(float(2 ** 53))
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["path"].alias("path"))

    at = F.lit("")
    for _ in range(3):
        at = F.array_min(F.transform(nodes[at], draw))["path"]
    return F.substring_index(at, "/", -1).cast("int")


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """One row per row of ``docs``: its shard, a gapless place in it, and its shard in the grown tree.

    ``size`` is the text's UTF-8 bytes plus 16 for the record; a null text has
    no bytes. ``doc_id`` alone decides the shard, so repeated ids (and all null
    ids) share one; each row still gets its own slot. Other columns are ignored.

    Slots are counted in parts: rows of a shard are dealt into ``PARTS`` by a
    hash, numbered there, and shifted by the sizes of the earlier parts. That
    table of sizes has at most shards x ``PARTS`` rows, so it is broadcast.
    """
    text = F.coalesce("text", F.lit(""))
    part = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(PARTS)).cast("int")
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).cast("int").alias("shard"), part.alias("part"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None)).cast("int").alias("grown_shard"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return placed.withColumn("within", within).join(F.broadcast(sizes), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("before") + F.col("within") - 1).alias("slot"), "grown_shard")
