"""Mixing a corpus to target weights over a tree of categories such as domain, language and source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tarmac.llm.store import stored
from tarmac.llm.text import words

PART_BITS = 12


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def place_in_epoch(seed: int, epoch: Column) -> Column:
    """A row's place in an epoch's order: a hash of its id, so that no sort of the corpus is needed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("doc_id")), 1)


def node_weight(path_levels: Sequence[str], weights: Mapping[str, float]) -> Column:
    """Weight of a node, which ``weights`` has by path ("web/en/src0"); the default is 1."""
    if not weights:
        return F.lit(1.0)
    given = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))
    path = F.concat_ws("/", *path_levels)
    return F.coalesce(F.get(F.map_values(F.map_filter(given, lambda k, _: k == path)), F.lit(0)), F.lit(1.0))


def leaf_tokens(sizes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """(levels, tokens) of each leaf that holds a token."""
    return sizes.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).where(F.col("tokens") > 0)


def whole_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], epochs: float) -> float:
    """The least budget of which ``share_out`` gives every leaf at least the tokens it holds.

    Goes up the tree: siblings get tokens by weight until the one that is largest for its weight
    has what it needs; what they take together is what their parent needs. Leaves of weight 0 need nothing.
    """
    nodes = leaves.select(*levels, (F.col("tokens") * epochs).alias("room"), F.col("tokens").cast("double").alias("need"))
    for depth in range(len(levels), 0, -1):
        above = list(levels[: depth - 1])
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        weighted = nodes.withColumn("weight", node_weight(levels[:depth], weights))
        reached = F.max(F.when(F.col("weight") > 0, F.col("need") / F.col("weight"))).over(siblings)
        taken = F.when(F.col("weight") > 0, F.least(F.col("room"), F.col("weight") * F.col("reached"))).otherwise(0.0)
        nodes = weighted.withColumn("reached", reached).groupBy(*above).agg(F.sum("room").alias("room"), F.sum(taken).alias("need"))
    return nodes.first()["need"] or 0.0


def share_out(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float, epochs: float) -> DataFrame:
    """``leaves`` (levels, tokens) with their ``allotted`` tokens.

    The budget goes down the tree level by level: children share their parent's tokens by weight,
    and none gets more than ``epochs`` times what it holds. What one can't take goes to its
    siblings first; only when all of them are full does their parent's own share shrink, to the
    benefit of its siblings.
    """
    for depth in range(1, len(levels) + 1):  # what has no weight makes no room for its ancestors
        leaves = leaves.where(node_weight(levels[:depth], weights) > 0)
    shared = leaves.withColumn("allotted", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        nodes = (
            shared.groupBy(*levels[:depth])
            .agg((F.sum("tokens") * epochs).alias("room"), F.first("allotted").alias("parent"))
            .withColumn("weight", node_weight(levels[:depth], weights))
        )
        # Fill children in order of room by weight: the level reached by the last one not full is the
        # greatest of these running levels, as each full child leaves more for the rest.
        siblings = Window.partitionBy(*levels[: depth - 1]) if depth > 1 else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.col("room") / F.col("weight"), *levels[:depth])
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        filled = nodes.withColumn("reached", (F.col("parent") - before) / after)
        part = F.least(F.col("room"), F.col("weight") * F.max("reached").over(siblings))
        shared = shared.drop("allotted").join(filled.select(*levels[:depth], part.alias("allotted")), list(levels[:depth]))
    return shared


def plan_mix(
    sizes: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, float],
    budget: float | None = None,
    epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """(levels, full, cut): whole epochs of each leaf, and where the prefix of its next epoch ends.

    ``sizes`` has doc_id, the levels and ``tokens``. The prefix has the rows before the first one
    with which the leaf would exceed its tokens. budget defaults to all tokens there are.
    """
    leaves = stored(leaf_tokens(sizes, levels))
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    allotted = stored(
        share_out(leaves, levels, weights, budget, epochs)
        .withColumn("full", F.floor(F.col("allotted") / F.col("tokens") + 1e-9))
        .withColumn("rest", F.col("allotted") - F.col("full") * F.col("tokens"))
        .select(*levels, "full", "rest")
    )
    placed = sizes.join(allotted, list(levels)).select(
        *levels, "tokens", "rest", "full", place_in_epoch(seed, F.col("full")).alias("place")
    )
    placed = placed.withColumn("part", F.shiftright("place", 63 - PART_BITS))
    # The part of the order in which the tokens run out, then the row within that part.
    ahead = Window.partitionBy(*levels).orderBy("part")
    parts = placed.groupBy(*levels, "part", "rest").agg(F.sum("tokens").alias("held"))
    last = (
        parts.withColumn("upto", F.sum("held").over(ahead))
        .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("held") <= F.col("rest")))
        .select(*levels, "part", (F.col("upto") - F.col("held")).alias("before"))
    )
    running = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("place"))
    ends = (
        placed.join(stored(last), [*levels, "part"])
        .withColumn("upto", F.col("before") + running)
        .where(F.col("upto") > F.col("rest"))
        .groupBy(*levels)
        .agg(F.min("place").alias("cut"))
    )
    return stored(allotted.join(ends, list(levels), "left").select(*levels, "full", "cut"))


def in_epochs(leaf_rows: DataFrame, plan: DataFrame, levels: Sequence[str], seed: int, least: int = 0) -> DataFrame:
    """Rows (doc_id, the levels, any others) with ``epoch``, once for each epoch from 0 in which they take part."""
    joined = leaf_rows.join(plan, list(levels), "left")
    partly = F.coalesce(place_in_epoch(seed, F.col("full")) < F.col("cut"), F.lit(False)).cast("bigint")
    times = F.greatest(F.coalesce("full", F.lit(0)) + partly, F.lit(least))
    return joined.withColumn("epoch", F.explode(F.when(times > 0, F.sequence(F.lit(0).cast("bigint"), times - 1))))


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, float],
    budget: int | None = None,
    epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """(doc_id, levels, tokens, epoch): the rows of the mix, once for each epoch they take part in.

    ``levels`` names the tree's levels and how a row gets its value; NULL counts as "none". Tokens are
    words. Rows without a word are never chosen. Rows that share a doc_id and leaf are chosen together.
    """
    named = (F.coalesce(value.cast("string"), F.lit("none")).alias(name) for name, value in levels.items())
    sizes = stored(docs.select("doc_id", *named, count_words(F.col("text")).alias("tokens")))
    plan = plan_mix(sizes, list(levels), weights, budget, epochs, seed)
    rows = in_epochs(sizes.where("tokens > 0"), plan, list(levels), seed)
    return rows.select("doc_id", *levels, "tokens", "epoch")


def mix_whole_rows(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, float], epochs: float = 4.0, seed: int = 0
) -> DataFrame:
    """``docs`` with all their columns, mixed to the target weights without losing a row.

    As ``mix_sources``, with the least budget that holds every leaf whole: the leaf that is largest for
    its weight takes part once, the others repeat until the weights are met or they reach ``epochs``.
    Rows without a word and those of weight 0 stay once.
    """
    named = [F.coalesce(value.cast("string"), F.lit("none")).alias(name) for name, value in levels.items()]
    sizes = stored(docs.select("doc_id", *named, count_words(F.col("text")).alias("tokens")))
    budget = whole_budget(leaf_tokens(sizes, list(levels)), list(levels), weights, epochs)
    plan = plan_mix(sizes, list(levels), weights, budget, epochs, seed)
    rows = docs.select("doc_id", *named, F.struct("*").alias("row"))
    return in_epochs(rows, plan, list(levels), seed, least=1).select("row.*")
