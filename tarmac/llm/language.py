"""Language of a text by prediction by partial matching on bytes.

Every language has a tree of byte contexts up to three bytes long, with counts from a bounded
sample of labelled texts. The code length of a byte follows from the longest context seen, with
escapes to shorter ones. Statistics are frozen after fitting, so a text's code length is a sum of
table lookups; the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tarmac.llm.buffers import text_bytes

ORDER = 3
#: Every text starts after this many blanks, so its first bytes have full contexts.
LEAD = " " * ORDER
UNKNOWN = "und"
PIECE = 1 << 20


@dataclass(frozen=True)
class ContextTrees:
    """Frozen trees of all languages: ``bits[node * 256 + byte, language]`` is a code length."""

    languages: tuple[str, ...]
    contexts: tuple[np.ndarray, ...]  # by length 1, 2, 3: context codes; their nodes follow in this order
    bits: np.ndarray

    def index(self) -> np.ndarray:
        """Node of the longest known context for each possible three bytes."""
        nodes, first = np.zeros(1, np.int32), 1
        for codes in self.contexts:
            nodes = np.tile(nodes, 256)
            nodes[codes] = np.arange(first, first + len(codes), dtype=np.int32)
            first += len(codes)
        return nodes


def fit_trees(samples: Mapping[str, list[str]], least_count: int = 8) -> ContextTrees:
    """Trees from sample texts per language; contexts seen fewer than ``least_count`` times in all are left out."""
    languages = tuple(sorted(samples))
    if not languages:
        return ContextTrees((), (), np.zeros((256, 0), np.float32))
    coded = [np.frombuffer("".join(LEAD + t for t in samples[k]).encode(), np.uint8).astype(np.int64) for k in languages]
    counts = np.stack([np.bincount(b, minlength=256) for b in coded], axis=1).astype(np.float32)
    seen, kinds = counts.sum(0), (counts > 0).sum(0)
    share = (counts + kinds / 256) / np.maximum(seen + kinds, 1)
    shares, contexts, above = [share[None].astype(np.float32)], [], np.zeros(1, np.int64)
    for length in range(1, ORDER + 1):
        codes = []
        for b in coded:
            code = np.zeros(max(len(b) - length, 0), np.int64)
            for k in range(length):
                code = code * 256 + b[k : k + len(code)]
            codes.append(code)
        known, times = np.unique(np.concatenate(codes), return_counts=True)
        known = known[times >= least_count]
        counts = np.zeros((len(known) * 256, len(languages)), np.float32)
        for i, (code, b) in enumerate(zip(codes, coded)):
            at = np.searchsorted(known, code)
            hit = at < len(known)
            hit[hit] = known[at[hit]] == code[hit]
            counts[:, i] = np.bincount(at[hit] * 256 + b[length:][hit], minlength=len(known) * 256)
        counts = counts.reshape(len(known), 256, len(languages))
        seen, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True, dtype=np.float32)
        shorter = shares[-1][above[known % 256 ** (length - 1)]]
        # Escape with the number of distinct successors as its count; unseen contexts always escape.
        counts += np.where(seen > 0, kinds, 1) * shorter
        counts /= np.maximum(seen + kinds, 1)
        shares.append(counts)
        contexts.append(known)
        if length == ORDER:
            break
        # Where a context of this length is unknown, its own shorter context stands in for it.
        filled = np.full(256**length, -1, np.int64)
        filled[known] = np.arange(len(known))
        rest = np.flatnonzero(filled < 0)
        filled[rest] = len(known) + above[rest % 256 ** (length - 1)]
        shares[-1] = np.concatenate([shares[-1], shares[-2]])
        above = filled
    kept = [s[:n] for s, n in zip(shares, [1, *map(len, contexts)])]
    bits = np.concatenate(kept)
    np.negative(np.log2(bits, out=bits), out=bits)
    return ContextTrees(languages, tuple(contexts), bits.reshape(-1, len(languages)))


def code_lengths(trees: ContextTrees, index: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits that each language's tree needs for each text; texts start with LEAD, which costs nothing."""
    total = np.zeros((len(offsets) - 1, len(trees.languages)))
    for low in range(ORDER, len(data), PIECE):
        high = min(low + PIECE, len(data))
        b = data[low - ORDER : high].astype(np.int32)
        node = index[(b[:-3] << 16) | (b[1:-2] << 8) | b[2:-1]]
        bits = trees.bits[node * 256 + b[3:]]
        first = int(np.searchsorted(offsets, low, "right")) - 1
        last = int(np.searchsorted(offsets, high, "left"))
        starts = offsets[first:last]
        for k in range(ORDER):
            lead = starts + k - low
            bits[lead[(lead >= 0) & (lead < high - low)]] = 0
        total[first:last] += np.add.reduceat(bits, np.maximum(starts - low, 0), axis=0, dtype=np.float64)
    return total


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def sample_texts(docs: DataFrame, per_language: int, longest: int) -> dict[str, list[str]]:
    """Up to ``per_language`` labelled texts of each language, chosen by hash.

    Of a text with more than ``longest`` characters a piece of that length is taken, from a place
    that the hash gives too.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text", F.xxhash64("text").alias("hash"))
    start = F.pmod("hash", F.greatest(F.length("text") - longest, F.lit(0)) + 1).cast("int") + 1
    pieces = labelled.select("lang", "hash", F.substring("text", start, F.lit(longest)).alias("text"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    rows = pieces.select("lang", "text", turn.alias("turn")).where(F.col("turn") <= per_language).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.turn)):
        samples.setdefault(row.lang, []).append(row.text.lower())
    return samples


def identify_language(docs: DataFrame, trees: ContextTrees, carried: str = "doc_id") -> DataFrame:
    """(``carried``, lang_pred, score) for each row: the language whose trees code the text shortest.

    score is that language's share of the probability, 0 to 1. A text that is NULL or has no letter
    is UNKNOWN with score 0, and so is every text when the trees know no language. Only the text
    decides; repeated rows get equal answers.
    """
    sent = docs.sparkSession.sparkContext.broadcast(trees)
    schema = T.StructType(
        [docs.schema[carried], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        index, names = model.index(), np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            known = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if len(names) > 1 and batch.num_rows:
                bits = code_lengths(model, index, data, offsets)
                best = np.where(known, bits.argmin(1), best)
                odds = np.exp2(-np.minimum(bits - bits.min(1, keepdims=True), 1000)).sum(1)
                score = np.where(known, 1 / odds, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                names=[carried, "lang_pred", "score"],
            )

    texts = docs.select(
        carried,
        F.concat(F.lit(LEAD), F.lower(F.coalesce("text", F.lit("")))).alias("text"),
        has_letter(F.col("text")).alias("has_letter"),
    )
    return texts.mapInArrow(predict, schema)
