"""Near-duplicate texts: all pairs of five-word shingle sets with a high Jaccard similarity.

Texts with equal sets are one node. Tiles bring together sets of near sizes that agree on a MinHash
key. Within a tile, bitmaps of the sets bound the overlap of a pair from above, and what passes is
decided by intersecting the sorted sets. Each tile first ties its members to one of them, which
joins large groups of copies with few comparisons. Tiles that still hold several groups may hide further
links: their members are compared where they share one of their rarest shingles, as similar sets must. Texts
that merely have a template in common don't.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.shingles import closed_text, mixed, shingle_sets
from tarmac.llm.store import stored

#: Sets with similarity 0.8 agree on one of 32 keys of 4 minima but for 5 pairs in 100 million.
KEYS, MINIMA = 32, 4
BITS = 1024
#: Members of a tile that one task puts in order of size.
PIECE = 10_000
#: Counters by which shingles are told rare; several shingles share one. Their number is fixed, so all tasks can have them.
COUNTERS = 1 << 20
FACTORS = np.random.default_rng(3).integers(0, 2**63, (KEYS * MINIMA, 1), np.uint64) * np.uint64(2) + np.uint64(1)

SIGNATURE = "doc_id {id}, n_shingles bigint, low bigint, high bigint, keys array<bigint>, bitmap array<bigint>"


def signature(hashes: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray]:
    """(low, high) identify the set; keys are its MinHash keys, bitmap holds the parity of its hashes by bit."""
    low, high = hashes.sum(), mixed(hashes).sum()
    minima = np.full(KEYS * MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        np.minimum(minima, (hashes[at : at + 4096] * FACTORS).min(axis=1), out=minima)
    keys = mixed((mixed(minima).reshape(KEYS, MINIMA) * FACTORS[:MINIMA, 0]).sum(axis=1) + np.arange(KEYS, dtype=np.uint64))
    parity = np.bincount((hashes >> np.uint64(54)).astype(np.int64), minlength=BITS) & 1
    return low, high, keys, np.packbits(parity.astype(np.uint8)).view(np.int64)


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, lows, highs, keys, maps = [], [], [], [], []
        for hashes in shingle_sets(batch.column("text")):
            low, high, own_keys, bitmap = signature(hashes)
            sizes.append(len(hashes))
            lows.append(low)
            highs.append(high)
            keys.append(own_keys)
            maps.append(bitmap)
        columns = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sizes, lows, highs)]
        lists = [
            pa.ListArray.from_arrays(
                np.arange(len(x) + 1, dtype=np.int32) * width, np.concatenate(x).view(np.int64) if x else np.zeros(0, np.int64)
            )
            for x, width in ((keys, KEYS), (maps, BITS // 64))
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *columns, *lists], names=["doc_id", "n_shingles", "low", "high", "keys", "bitmap"]
        )


def sorted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [x.view(np.int64) for x in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "hashes"]
        )


def rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, as many as it can have before the first that a similar set shares.

    All sets order their shingles alike. For a similar set that is not smaller, the first few of these, which are
    ``leading``, are enough.
    """
    for batch in batches:
        sets = batch.column("hashes")
        ends, values = sets.offsets.to_numpy(), sets.values.to_numpy()
        kept, leading, sizes = [np.zeros(0, np.int64)], [np.zeros(0, bool)], []
        for low, high in zip(ends[:-1], ends[1:]):
            hashes, n = values[low:high], int(high - low)
            most = n + percent * n // -100 + 1  # less the shared ones, rounded up
            order = np.lexsort((hashes, counts[hashes & (COUNTERS - 1)]))[:most]
            kept.append(hashes[order])
            leading.append(np.arange(most) <= n + 2 * percent * n // -(100 + percent))
            sizes.append(most)
        node, n = (np.repeat(x, sizes) for x in (batch.column("node").to_numpy(), np.diff(ends)))
        columns = [np.concatenate(kept), node, n.astype(np.int64), np.concatenate(leading)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["shingle", "node", "n", "leading"])


def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of sorted sets the sizes of their intersection and union."""
    for batch in batches:
        sides = []
        for name in ("a_hashes", "b_hashes"):
            column = batch.column(name)
            at, values = column.offsets.to_numpy(), column.values.to_numpy()
            sides.append([values[i:j] for i, j in zip(at[:-1], at[1:])])
        shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides)], np.int64)
        either = np.array([len(x) + len(y) for x, y in zip(*sides)], np.int64) - shared
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(shared), pa.array(either)], names=["a", "b", "shared", "either"]
        )


def may_be_similar(n: Column, bitmap: Column, m: Column, other: Column, percent: int) -> Column:
    """Whether sizes and bitmaps leave room for the similarity.

    Each differing bit stands for a hash that only one set has, so the bits bound the overlap
    from above by (n + m - bits) / 2.
    """
    differing = F.aggregate(
        F.zip_with(bitmap, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda acc, x: acc + x
    )
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * (n + m - differing) >= 2 * percent * (n + m))


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar, by exact intersection of the sorted sets."""
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    sets = sets_of(texts, ends)
    sided = pairs.join(sets.toDF("a", "a_hashes"), "a").join(sets.toDF("b", "b_hashes"), "b")
    counts = sided.mapInArrow(overlaps, "a bigint, b bigint, shared bigint, either bigint")
    return counts.where(100 * F.col("shared") >= percent * F.col("either")).select("a", "b")


def sets_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, hashes): the sorted sets of ``nodes``."""
    closed = texts.join(nodes, "node", "left_semi").select("node", closed_text(F.col("text")).alias("text"))
    return stored(closed.mapInArrow(sorted_sets, "node bigint, hashes array<bigint>"))


def open_pairs(groups: DataFrame, texts: DataFrame, side: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``groups`` (node, component) of different components that may be similar.

    They share a rare shingle, and their sizes and bitmaps, which ``side`` (node, set) has, leave room. Per
    shingle, members of its largest component are only compared with others.
    """
    sets = sets_of(texts, groups)
    counter = F.transform("hashes", lambda h: h.bitwiseAND(COUNTERS - 1).cast("int"))
    counted = sets.select(F.explode(counter).alias("counter")).groupBy("counter").count().toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["count"].to_numpy()
    rare = sets.mapInArrow(partial(rarest, counts=counts, percent=percent), "shingle bigint, node bigint, n bigint, leading boolean")
    held = stored(rare.join(groups, "node"))
    sizes = held.groupBy("shingle", "component").count().groupBy("shingle")
    shared = sizes.agg(F.max_by("component", "count").alias("main"), F.count("*").alias("components")).where("components > 1")
    members = stored(held.join(shared.drop("components"), "shingle").join(side, "node"))
    member = F.struct("n", "node", "leading", "component", "set")
    outside = members.where("component <> main").select("shingle", member.alias("u"))
    others = members.select("shingle", member.alias("v"))
    smaller_leads = F.when(F.struct("u.n", "u.node") < F.struct("v.n", "v.node"), F.col("u.leading")).otherwise(F.col("v.leading"))
    room = may_be_similar(*(F.col(f"{s}.set.{c}") for s in ("u", "v") for c in ("n_shingles", "bitmap")), percent)
    pairs = outside.join(others, "shingle").where((F.col("u.component") != F.col("v.component")) & smaller_leads & room)
    return pairs.select(F.least("u.node", "v.node").alias("a"), F.greatest("u.node", "v.node").alias("b")).distinct()


def tiles_of(nodes: DataFrame, percent: int) -> DataFrame:
    """(tile, node, n_shingles): a set is in the tiles of its own size band, and of the next if a similar set may be there.

    A band ends where the next power of two begins.
    """

    def band(size: Column) -> Column:
        return F.length(F.bin(size))

    n = F.col("n_shingles")
    bands = F.array_distinct(F.array(band(n), band(F.floor(n * 100 / percent))))
    tiles = F.flatten(F.transform(bands, lambda b: F.transform("keys", lambda k: F.xxhash64(k, b))))
    return nodes.select(F.explode(tiles).alias("tile"), "node", "n_shingles")


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): for every row its set's size and its group's least doc_id.

    Rows are linked when their sets' Jaccard similarity is at least ``percent`` / 100; a group is all
    that is connected by links. Rows without a word are linked with nothing, and so are rows whose
    doc_id is NULL; both keep their own doc_id. Rows that share a doc_id are one group. doc_id is an integer.
    """
    closed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), closed_text(F.col("text")).alias("text"))
    rows = stored(closed.mapInArrow(signatures, SIGNATURE.format(id="bigint")))
    identity = ["low", "high", "n_shingles"]
    linkable = rows.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    sets = stored(
        linkable.groupBy(*identity).agg(
            F.min("doc_id").alias("node"), F.first("keys").alias("keys"), F.first("bitmap").alias("bitmap")
        )
    )
    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    side = sets.select("node", F.struct("n_shingles", "bitmap").alias("set"))

    # Tie every member of a tile to the tile's least one and to the one before it by size. Large tiles
    # are put in order piece by piece, so that no task holds a whole one.
    tiles = tiles_of(sets, percent)
    centres = tiles.groupBy("tile").agg(F.min("node").alias("centre"), F.count("*").alias("members"))
    shared = stored(tiles.join(centres.where("members > 1"), "tile"))
    piece = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / PIECE))
    before = F.lag("node").over(Window.partitionBy("tile", piece).orderBy("n_shingles", "node"))
    ties = (
        shared.withColumn("before", before)
        .select("node", F.explode(F.array("centre", "before")).alias("other"))
        .where("node <> other")
        .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
        .distinct()
    )
    room = may_be_similar(*(F.col(f"{s}.{c}") for s in ("x", "y") for c in ("n_shingles", "bitmap")), percent)
    ties = ties.join(side.toDF("a", "x"), "a").join(side.toDF("b", "y"), "b").where(room).select("a", "b")
    tied = stored(similar_pairs(stored(ties), texts, percent))
    group = stored(connected_components(tied))

    # A similar pair that is still apart stands in a tile that holds several groups.
    in_group = shared.join(group, "node", "left").select("tile", "node", F.coalesce("component", "node").alias("component"))
    mixed_tiles = in_group.groupBy("tile").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    apart = stored(in_group.join(mixed_tiles, "tile", "left_semi").select("node", "component").distinct())
    links = tied.union(similar_pairs(stored(open_pairs(apart, texts, side, percent)), texts, percent))

    component = stored(connected_components(links))
    named = stored(sets.select(*identity, "node").join(component, "node", "left").select(*identity, F.coalesce("component", "node").alias("component")))
    return rows.select("doc_id", *identity).join(named, identity, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component", "doc_id")).alias("component_id"),
    )
