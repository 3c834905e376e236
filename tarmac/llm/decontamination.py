"""Benchmark items inside documents, by MinHash signatures per item size and exact containment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.store import stored
from tarmac.llm.text import let, words

WIDTH = 5


def word_hashes(text: Column) -> Column:
    return F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))


def windows(hashes: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order; none for shorter texts."""
    starts = F.sequence(F.lit(0), F.size(hashes) - width)
    return F.when(
        F.size(hashes) >= width, F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width))))
    ).otherwise(F.array().cast("array<bigint>"))


def item_shingles(text: Column) -> Column:
    """(width, hashes): five-word shingles; an item of fewer words is one shingle of all its words."""

    def of_words(h: Column) -> Column:
        width = F.least(F.size(h), F.lit(WIDTH))
        found = F.array().cast("array<bigint>")
        for k in range(1, WIDTH + 1):
            found = F.when(width == k, windows(h, k)).otherwise(found)
        return F.struct(width.alias("width"), found.alias("hashes"))

    return let(word_hashes(text), of_words)


def item_signatures(items: DataFrame, percent: int) -> DataFrame:
    """(part, item_id, width, n, hashes, signature) for each item with a word; ``part`` is its size's power of two.

    An item of n shingles may miss some of them in a document and still count as contained. Its
    signature holds its least hashes, one more than it may miss, so a document that contains the
    item shares at least one of them.
    """
    found = items.select("item_id", item_shingles(F.col("text")).alias("found"))
    sets = found.select("item_id", "found.width", F.sort_array(F.array_distinct("found.hashes")).alias("hashes"))
    n = F.size("hashes")
    may_miss = n - F.ceil(n * percent / 100).cast("int")
    return sets.where(n > 0).select(
        F.length(F.bin(n)).alias("part"),
        "item_id",
        "width",
        n.alias("n"),
        "hashes",
        F.slice("hashes", F.lit(1), may_miss + 1).alias("signature"),
    )


def row_key() -> Column:
    """Stands for a document's id and text; repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """(row_key, doc_id, item_id, n_shingles, n_shared, containment): items found inside documents.

    An item counts as found when at least ``percent`` / 100 of its distinct five-word shingles occur
    in the document; an item of fewer than five words, when all its words stand there in a row. Items and texts
    without a word, or NULL, are never found and contain nothing. Repeated rows give one result. Every word of
    every document is looked at.
    """
    signed = stored(item_signatures(items, percent))
    keys = stored(signed.select("part", "item_id", "n", F.explode("signature").alias("hash")))
    # Document hashes above a part's greatest signature hash can't meet it; small documents skip large parts.
    bounds = signed.groupBy("part").agg(F.max(F.element_at("signature", -1)).alias("most"), F.collect_set("width").alias("widths")).collect()
    widths = sorted({width for row in bounds for width in row.widths})
    hashes = let(word_hashes(F.col("text")), lambda h: F.concat(F.array().cast("array<bigint>"), *(windows(h, k) for k in widths)))

    def within_bounds(h: Column) -> Column:
        most = F.lit(None).cast("bigint")
        for row in bounds:
            fits = F.size(h) * 100 >= percent * 2 ** (row.part - 1)
            most = F.greatest(most, F.when(fits, F.lit(row.most)))
        return let(most, lambda m: F.filter(h, lambda x: x <= m))

    met = (
        docs.select(row_key().alias("row_key"), F.explode(let(hashes, within_bounds)).alias("hash"))
        .join(keys, "hash")
        .select("row_key", "item_id")
        .distinct()
    )
    candidates = stored(met.groupBy("row_key").agg(F.collect_set("item_id").alias("items")))
    inside = (
        docs.select(row_key().alias("row_key"), "doc_id", "text")
        .join(candidates, "row_key")
        .select("row_key", "doc_id", "items", F.array_distinct(hashes).alias("found"))
        .select("row_key", "doc_id", "found", F.explode("items").alias("item_id"))
        .join(signed.select("item_id", "n", "hashes"), "item_id")
        .withColumn("n_shared", F.size(F.array_intersect("found", "hashes")))
    )
    return (
        inside.where(100 * F.col("n_shared") >= percent * F.col("n"))
        .select("row_key", "doc_id", "item_id", F.col("n").alias("n_shingles"), "n_shared", (F.col("n_shared") / F.col("n")).alias("containment"))
        .distinct()
    )


def without_leaks(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns."""
    leaked = stored(find_leaks(docs, items, percent).select(F.col("row_key").alias("leaked_key")).distinct())
    return docs.join(leaked, row_key() == leaked["leaked_key"], "left_anti")
