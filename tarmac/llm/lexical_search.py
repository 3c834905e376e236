"""Ranked lexical search: the best documents for each item, by weighted counts of the item's words.

Documents that use the same words are brought together in cells. Within a cell every word has a posting
list, so a word's postings over the corpus form blocks of similar documents. A long block keeps a summary:
for every word that shares an item with its own, the largest impact in the block. An item's weights times the
summary bound the score of every document in the block from above, and a block is skipped only when that
bound is below the score of the worst document the item still holds. Results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tarmac.llm.store import stored
from tarmac.llm.terms import term_runs, texts_of

#: Words of items that are searched for in one pass over the documents.
PASS_WORDS = 200_000
#: Documents of a cell, and the postings from which a block has a summary.
CELL, SUMMARIZED = 1024, 16
SIGNS = 16

COUNTS = "doc_id bigint, n bigint, words array<int>, times array<int>"
VECTORS = "doc_id bigint, likeness int, words array<int>, impacts array<int>"
INDEX = (
    "doc_ids array<bigint>, words array<int>, starts array<int>, members array<int>, impacts array<int>, "
    "bounded array<int>, bound_starts array<int>, bound_words array<int>, bounds array<int>"
)
HITS = "item int, doc_id bigint, score bigint"
NO_ID = np.iinfo(np.int64).max  # stands for a missing doc_id, which comes last among equal scores


class Items(NamedTuple):
    """Items searched for together: their ids, distinct words as numbers, and each number's weight."""

    ids: list
    words: list[np.ndarray]
    numbers: dict[bytes, int]


def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [sorted({w for run in term_runs(text) for w in run}) for text in texts_of(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(words, pa.list_(pa.binary()))], names=["item_id", "words"])


def item_passes(items: DataFrame) -> Iterator[Items]:
    """The items in groups that fit into every task. Rows with the same item_id are one item."""
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, words array<binary>"
    found = items.select("item_id", "text").mapInArrow(item_words, schema)
    whole = found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"))
    ids, words, numbers, held = [], [], {}, 0
    for row in stored(whole).orderBy("item_id").toLocalIterator():
        ids.append(row.item_id)
        words.append(np.unique(np.array([numbers.setdefault(bytes(w), len(numbers)) for w in row.words], np.int64)))
        held += len(row.words)
        if held >= PASS_WORDS:
            yield Items(ids, words, numbers)
            ids, words, numbers, held = [], [], {}, 0
    if ids:
        yield Items(ids, words, numbers)


def lists(values: list[np.ndarray], kind: type = np.int32) -> pa.Array:
    """Arrays as one column of lists."""
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, kind), *values]).astype(kind))


def rows_of(column: pa.Array) -> list[np.ndarray]:
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    return [values[i:j] for i, j in zip(ends[:-1], ends[1:])]


def count_words(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """For each text all its words' number, and how often it has each of the items' words."""
    for batch in batches:
        totals, words, times = [], [], []
        for text in texts_of(batch.column("text")):
            total, counts = 0, Counter()
            for run in term_runs(text):
                total += len(run)
                counts.update(map(numbers.get, run))
            del counts[None]
            totals.append(total)
            words.append(np.fromiter(counts.keys(), np.int32, len(counts)))
            times.append(np.fromiter(counts.values(), np.int32, len(counts)))
        doc_id = batch.column("doc_id").fill_null(NO_ID)
        yield pa.RecordBatch.from_arrays([doc_id, pa.array(totals, pa.int64()), lists(words), lists(times)], names=["doc_id", "n", "words", "times"])


def weigh(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, length: int) -> Iterator[pa.RecordBatch]:
    """Impacts of a document's words, and its likeness: the sides of random planes on which it lies.

    ``documents`` is the number of documents with a word, ``length`` the number of all their words.
    """
    planes = np.random.default_rng(13).standard_normal((len(weights), SIGNS)) * weights[:, None]
    for batch in batches:
        impacts, likeness = [], []
        for n, words, times in zip(batch.column("n").to_pylist(), rows_of(batch.column("words")), rows_of(batch.column("times"))):
            times = times.astype(np.int64)
            impacts.append(1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * n * documents // length)))
            sides = impacts[-1] @ planes[words] > 0
            likeness.append(int(np.packbits(sides).view(">u2")[0]))
        columns = [batch.column("doc_id"), pa.array(likeness, pa.int32()), batch.column("words"), lists(impacts)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "likeness", "words", "impacts"])


def index_cells(batches: Iterator[pa.RecordBatch], partners: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per cell of neighbouring documents: posting lists by word, and summaries of the long ones.

    ``partners`` has for each word all words that share an item with it.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, CELL):
            cell = batch.slice(at, CELL)
            rows = rows_of(cell.column("words"))
            word, impact = np.concatenate(rows), np.concatenate(rows_of(cell.column("impacts")))
            member = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
            order = np.argsort(word, kind="stable")
            words, starts = np.unique(word[order], return_index=True)
            starts = np.append(starts, len(word))
            held = np.zeros((len(rows), len(words)), np.int32)
            held[member, np.searchsorted(words, word)] = impact
            bounded = np.flatnonzero(np.diff(starts) >= SUMMARIZED)
            near, bounds = [], []
            for k in bounded:
                columns = np.searchsorted(words, np.intersect1d(partners[words[k]], words, assume_unique=True))
                most = held[np.ix_(member[order[starts[k] : starts[k + 1]]], columns)].max(axis=0)
                near.append(words[columns[most > 0]])
                bounds.append(most[most > 0])
            parts = [words, starts, member[order], impact[order], words[bounded], np.cumsum([0, *map(len, near)])]
            columns = [lists([cell.column("doc_id").to_numpy()], np.int64), *(lists([p]) for p in parts)]
            columns += [lists([np.concatenate([np.zeros(0, np.int32), *p])]) for p in (near, bounds)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in INDEX.split(", ")])


def search_cells(batches: Iterator[pa.RecordBatch], items: list[np.ndarray], weights: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """The best documents of these cells for each item."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
    weight_here = np.zeros(len(weights), np.int64)
    for batch in batches:
        for cell in zip(*(rows_of(column) for column in batch.columns)):
            doc_ids, words, starts, members, impacts, bounded, bound_starts, bound_words, bounds = cell
            summary = dict(zip(bounded.tolist(), zip(bound_starts[:-1].tolist(), bound_starts[1:].tolist())))
            held = np.zeros((len(words), len(doc_ids)), np.int64)
            held[np.repeat(np.arange(len(words)), np.diff(starts)), members] = impacts
            for k, item in enumerate(items):
                here = np.searchsorted(words, item)
                here = here[words[np.minimum(here, len(words) - 1)] == item] if len(words) else here[:0]
                scores, ids = best[k]
                least = scores[-1] if len(scores) == most else 1
                weight_here[item] = weights[item]
                open_blocks = []
                for row in here.tolist():
                    low, high = summary.get(int(words[row]), (0, 0))
                    if low == high or weight_here[bound_words[low:high]] @ bounds[low:high].astype(np.int64) >= least:
                        open_blocks.append(members[starts[row] : starts[row + 1]])
                weight_here[item] = 0
                if open_blocks:
                    found = np.unique(np.concatenate(open_blocks))
                    scored = weights[words[here]] @ held[np.ix_(here, found)]
                    good = scored >= least
                    scores, ids = np.append(scores, scored[good]), np.append(ids, doc_ids[found[good]])
                    order = np.lexsort((ids, -scores))[:most]
                    best[k] = scores[order], ids[order]
    item = np.repeat(np.arange(len(items), dtype=np.int32), [len(ids) for _, ids in best])
    scores, ids = (np.concatenate([np.zeros(0, np.int64), *(b[side] for b in best)]) for side in (0, 1))
    yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], names=["item", "doc_id", "score"])


def search_pass(docs: DataFrame, items: Items, most: int) -> DataFrame:
    """(item_id, rank, doc_id, score) for the items of one pass."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counted = stored(texts.mapInArrow(partial(count_words, numbers=items.numbers), COUNTS))
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(items.numbers), np.int64)
    for word, number in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holders[word] = number
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)

    sharing: list[list[np.ndarray]] = [[] for _ in weights]
    for words in items.words:
        for word in words:
            sharing[word].append(words)
    partners = [np.unique(np.concatenate(s)) for s in sharing]

    weigh_these = partial(weigh, weights=weights, documents=documents, length=length)
    vectors = stored(counted.where(F.size("words") > 0).mapInArrow(weigh_these, VECTORS))
    alike = vectors.repartitionByRange("likeness", "doc_id").sortWithinPartitions("likeness", "doc_id")
    index = stored(alike.mapInArrow(partial(index_cells, partners=partners), INDEX))
    hits = index.mapInArrow(partial(search_cells, items=items.words, weights=weights, most=most), HITS)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ids = spark.createDataFrame(list(enumerate(items.ids)), "item int, item_id bigint")
    ranked = hits.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``most`` best documents with a score above 0, the best first.

    Words count once per item. Rows with the same item_id are one item; an item without words has no
    result. Documents with equal scores are ranked by doc_id, one without an id last; repeated rows are documents of
    their own. item_id and doc_id are integers.
    """
    none = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.union, (search_pass(docs, part, most) for part in item_passes(items)), none)
