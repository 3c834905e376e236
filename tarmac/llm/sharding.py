"""Placing documents on shards by descending a weighted tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

#: A node is either a weight (a leaf, holding one shard) or a mapping of child names to nodes.
Tree = Mapping[str, "Tree | float"]

REGIONS: Tree = {
    "west": {"rack0": {"s0": 1.0, "s1": 1.0}, "rack1": {"s2": 1.0, "s3": 1.0}},
    "east": {"rack0": {"s4": 1.0, "s5": 1.0}, "rack1": {"s6": 1.0, "s7": 1.0}},
}
#: One more shard comes as a region of its own, so that rows move to it and nowhere else.
NEW_REGION: Tree = {"annex": {"rack0": {"s8": 1.0}}}

NUMBERING_BITS = 12
#: Copies of a document that are kept apart in the numbering of a shard.
COPIES_APART = 16


def weight(node: Tree | float) -> float:
    return sum(weight(child) for child in node.values()) if isinstance(node, Mapping) else float(node)


def leaves(tree: Tree) -> list[str]:
    """Names of the shards in tree order; a shard's number is its place in this list."""
    return [x for name, node in tree.items() for x in (leaves(node) if isinstance(node, Mapping) else [name])]


def draw(key: Column, path: str, share: float) -> Column:
    """A node's draw for a key: exponential with the node's weight as rate; the least draw wins.

    It depends on the key, the node's path and its weight alone, so changing one node's
    weight moves keys only to or from that node among its siblings.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + 1) / float(2**53 + 1)
    return -F.log(uniform) / share


def shard_of(key: Column, tree: Tree, path: str = "", first: int = 0) -> Column:
    """Number of the shard that ``key`` reaches when each level's least draw is followed."""
    ranked, at = [], first
    for name, node in tree.items():
        if weight(node) > 0:
            here = f"{path}/{name}"
            below = shard_of(key, node, here, at) if isinstance(node, Mapping) else F.lit(at)
            ranked.append(F.struct(draw(key, here, weight(node)).alias("draw"), below.alias("shard")))
        at += len(leaves({name: node}))
    return (F.least(*ranked) if len(ranked) > 1 else ranked[0])["shard"]


def place_on_shards(docs: DataFrame, tree: Tree = REGIONS, grown: Tree | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) for each row of ``docs``.

    size is the text's UTF-8 length plus 1 and text_crc32 its checksum, both as of an empty
    text for NULL. slot numbers the rows of a shard from 0 without gaps: first every document once,
    then the second copies of those that have one, and so on. grown_shard is the shard under the tree ``grown``. Rows with the same doc_id, or with a NULL one, share a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.shiftrightunsigned(F.xxhash64(key), 64 - NUMBERING_BITS).alias("part"),
    )
    copy = F.row_number().over(Window.partitionBy("shard", "part", "doc_id").orderBy("text_crc32", "size"))
    placed = placed.withColumn("copy", F.least(copy, F.lit(COPIES_APART)))
    # Number within small parts of a shard, then add the rows of the parts before.
    part = Window.partitionBy("shard", "copy", "part")
    ahead = Window.partitionBy("shard").orderBy("copy", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "copy", "part").count().select(
        "shard", "copy", "part", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("offset")
    )
    numbered = placed.withColumn("nth", F.row_number().over(part.orderBy("doc_id", "text_crc32", "size")))
    return numbered.join(offsets, ["shard", "copy", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("nth") - 1).alias("slot"), "grown_shard"
    )
