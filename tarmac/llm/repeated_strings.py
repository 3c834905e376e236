"""Removing repeated byte strings from a corpus by parsing it into phrases at content-defined triggers.

A trigger is the 32-byte string with the least rolling hash in some 100-byte string, so equal
100-byte strings have equal triggers at equal places. The phrase of a trigger is all text covered by
the 100-byte strings that share it. Highly repetitive text yields few distinct phrases: a phrase that
stood earlier is removed as a whole, and only phrases that meet a different one at the same trigger
are compared string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tarmac.llm.buffers import runs_of_strings, text_bytes
from tarmac.llm.shingles import mixed
from tarmac.llm.store import stored

LENGTH = 100  # of a repeated string
GRAM = 32  # of a trigger
SLIDE = LENGTH - GRAM  # places of a trigger in a string, less one
PIECE = 1 << 19
INDEX = np.uint64((1 << 20) - 1)  # low bits that hold a place within a piece

RANDOM = np.random.default_rng(6)
BYTES = RANDOM.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0xD1342543DE82EF95
POWERS = np.cumprod(np.full(PIECE + 2 * LENGTH, BASE, np.uint64))
INVERSES = np.cumprod(np.full(PIECE + 2 * LENGTH, pow(BASE, -1, 2**64), np.uint64))

PHRASES = "spread bigint, anchor bigint, phrase bigint, doc_id bigint, start bigint, strings int, lead int, copied boolean"
RANGES = "doc_id bigint, start bigint, stop bigint"


def running_hash(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * POWERS[: len(data)])])


def hash_between(running: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of the bytes from start to stop, whatever stands around them."""
    return mixed((running[stop] - running[start]) * INVERSES[start])


def phrases_in(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, strings, lead, anchor, phrase) of the phrases in a buffer; ``ends`` has each byte's text end.

    ``strings`` counts the phrase's 100-byte strings, ``lead`` the bytes before its trigger.
    """
    count = len(data) - LENGTH + 1
    running = running_hash(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = hash_between(running, places, places + GRAM)
    least = (grams & ~INDEX) | places.astype(np.uint64)
    for step in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[:count], least[SLIDE + 1 - 64 :][:count])
    whole = np.flatnonzero(ends[:count] >= places[:count] + LENGTH)
    trigger = (least[whole] & INDEX).astype(np.int64)
    first = np.flatnonzero(np.diff(trigger, prepend=-1))
    start, strings = whole[first], np.diff(first, append=len(whole))
    return start, strings, trigger[first] - start, grams[trigger[first]], hash_between(running, start, start + strings + LENGTH - 1)


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of whole texts. Of equal phrases in a batch all but the first are marked as copied.

    ``spread`` deals rows to tasks: by trigger, or evenly for copied ones, so a passage that a large
    part of the corpus shares doesn't gather in one task.
    """
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        found = []
        for first, last in runs_of_strings(offsets, PIECE):
            low, high = int(offsets[first]), int(offsets[last])
            for at in range(low, max(high - LENGTH + 1, low), PIECE):
                piece = data[at : min(at + PIECE + LENGTH - 1, high)]
                if len(piece) < LENGTH:
                    continue
                bounds = np.clip(offsets[first : last + 1] - at, 0, len(piece))
                start, *rest = phrases_in(piece, np.repeat(bounds[1:], np.diff(bounds)))
                text = np.searchsorted(offsets, start + at, "right") - 1
                found.append((ids[text], start + at - offsets[text], *rest))
        if not found:
            continue
        doc, start, strings, lead, anchor, phrase = (np.concatenate(x) for x in zip(*found))
        both = mixed(anchor) + phrase
        order = np.lexsort((start, doc, both))
        new = np.diff(both[order], prepend=both[order[:1]] + np.uint64(1)) != 0
        chief = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        copied = np.zeros(len(doc), bool)
        copied[order] = (doc[order] != doc[chief]) | (start[order] != start[chief])
        spread = np.where(copied, mixed(doc.astype(np.uint64) + phrase), anchor)
        columns = [x.view(np.int64) for x in (spread, anchor, phrase)] + [doc, start, strings.astype(np.int32), lead.astype(np.int32), copied]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=[c.split()[0] for c in PHRASES.split(", ")])


def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed phrase of each text."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        phrases = batch.column("phrases")
        text = np.repeat(np.arange(batch.num_rows), np.diff(phrases.offsets.to_numpy()))
        anchor, start, strings, lead = (x.to_numpy() for x in phrases.flatten().flatten())
        low = offsets[text] + start
        held = data.tobytes()
        cut = [held[i:j] for i, j in zip(low, low + strings + LENGTH - 1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchor, batch.column("doc_id").to_numpy()[text], start, lead)] + [pa.array(cut, pa.binary())],
            names=["anchor", "doc_id", "start", "lead", "bytes"],
        )


def earlier_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of phrases whose 100-byte strings stood in an earlier phrase with the same trigger.

    Phrases come sorted by trigger, then by place in the corpus. What the last trigger of a batch has
    shown is remembered for the next batch.
    """
    seen, open_anchor, last = np.zeros(0, np.uint64), None, None
    for batch in batches:
        anchor, doc, start, lead = (batch.column(x).to_numpy() for x in ("anchor", "doc_id", "start", "lead"))
        place = np.stack([anchor, doc, start], axis=1)
        again = np.concatenate([[last is not None and bool((place[0] == last).all())], (place[1:] == place[:-1]).all(axis=1)]) if len(place) else []
        keep = np.flatnonzero(~np.asarray(again, bool))
        if not len(keep):
            continue
        last = place[-1]
        anchor, doc, start, lead = anchor[keep], doc[keep], start[keep], lead[keep]
        texts = batch.column("bytes").take(pa.array(keep))
        lengths = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1])
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        strings = lengths - LENGTH + 1
        row = np.repeat(np.arange(len(keep)), strings)
        within = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        at = (np.cumsum(lengths) - lengths)[row] + within
        hashes = np.zeros(len(row), np.uint64)
        for low in range(0, len(data), PIECE):
            mine = np.flatnonzero((at >= low) & (at < low + PIECE))
            running = running_hash(data[low : low + PIECE + LENGTH])
            hashes[mine] = hash_between(running, at[mine] - low, at[mine] - low + LENGTH)
        keys = mixed(hashes + mixed(anchor[row].view(np.uint64) + (lead[row] - within).astype(np.uint64)))
        _, first = np.unique(keys, return_index=True)
        earlier = np.ones(len(keys), bool)
        earlier[first] = False
        if open_anchor == anchor[0]:
            earlier |= (anchor[row] == open_anchor) & np.isin(keys, seen)
        of_last = np.unique(keys[anchor[row] == anchor[-1]])
        seen = np.union1d(seen, of_last) if open_anchor == anchor[-1] else of_last
        open_anchor = anchor[-1]
        hit = np.flatnonzero(earlier)
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)
        low = hit[new]
        high = hit[np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)] if len(hit) else hit
        begin = start[row[low]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc[row[low]], begin + within[low], begin + within[high] + LENGTH)], names=["doc_id", "start", "stop"]
        )


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes of its ranges: sizes, number of removed runs, digest of the rest."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        held, rows = data.tobytes(), []
        for i, ranges in enumerate(batch.column("ranges")):
            low, high = int(offsets[i]), int(offsets[i + 1])
            kept, spans, removed, at = hashlib.sha256(), 0, 0, 0
            for start, stop in sorted((r["start"], r["stop"]) for r in ranges.as_py() or ()):
                if start > at or spans == 0:
                    kept.update(held[low + at : low + start])
                    spans += 1
                    at = start
                removed += max(stop - at, 0)
                at = max(at, stop)
            kept.update(held[low + at : high])
            rows.append((high - low, removed, spans, kept.hexdigest()))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id")] + [pa.array(x, pa.int64()) for x in columns[:3]] + [pa.array(columns[3], pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop): byte ranges covered by 100-byte strings that also start earlier in the corpus.

    Earlier means in a text with a smaller doc_id, or earlier in the same text. Ranges may overlap.
    doc_id is an integer; rows where it is NULL are left out, and rows that repeat another count once.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    at_trigger = Window.partitionBy("spread")
    in_order = Window.partitionBy("spread", "phrase").orderBy("doc_id", "start")
    phrases = (
        texts.mapInArrow(parse, PHRASES)
        .withColumn("varied", F.min("phrase").over(at_trigger) != F.max("phrase").over(at_trigger))
        .withColumn("chief", F.first(F.struct("doc_id", "start")).over(in_order))
        .withColumn("copied", F.col("copied") | (F.col("chief") != F.struct("doc_id", "start")))
    )
    known = stored(phrases.where("copied or varied").select("anchor", "doc_id", "start", "strings", "lead", "copied"))
    compared = known.where("not copied").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "strings", "lead")).alias("phrases"))
    partly = (
        texts.join(compared, "doc_id")
        .mapInArrow(contexts, "anchor bigint, doc_id bigint, start bigint, lead int, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(earlier_strings, RANGES)
    )
    wholly = known.where("copied").select("doc_id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("stop"))
    return wholly.union(partly)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for each row: its text without repeated strings.

    Texts count as UTF-8 bytes, NULL as none. n_spans counts the separate runs that were removed.
    """
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(ranges, "doc_id", "left")
    return texts.mapInArrow(
        cut_out, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
