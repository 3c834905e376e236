"""Licence scans: template markup compiled into automata over words.

An automaton has a state for every word of its template. Optional regions add jumps past them, and
a replaceable region is a row of states that take any word and may be left at any point. All states a
text can be in are followed together; every such set of states is worked out once per task. A text is accepted
where its words run through the whole template, so mandatory wording has to match word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.license_templates import PHRASES, TEMPLATES
from tarmac.llm.terms import term_runs, texts_of

#: Words that a replaceable region may hold.
REPLACED = 40

FOUND = "array<struct<label:string,first:bigint,last:bigint>>"


class Automaton:
    """Follows words from the start of a template until all of it was read."""

    def __init__(self, markup: str) -> None:
        self.words: list[bytes | None] = []  # what each state waits for; None takes any word
        jumps, opened = [], []
        for part in re.split(r"(<<.*?>>)", markup, flags=re.S):
            at = len(self.words)
            if part.startswith("<<beginOptional"):
                opened.append(at)
            elif part.startswith("<<endOptional"):
                jumps.append((opened.pop(), at))
            elif part.startswith("<<var"):
                self.words += [None] * REPLACED
                jumps += [(state, at + REPLACED) for state in range(at, at + REPLACED)]
            else:
                self.words += [word for run in term_runs(part.encode()) for word in run]
        self.end = len(self.words)
        reach = [frozenset([state]) for state in range(self.end + 1)]  # with all states that jumps lead to
        for start, stop in sorted(jumps, reverse=True):
            reach[start] |= reach[stop]
        self.reach, self.begin = reach, reach[0]
        self.first_words = {None if state == self.end else self.words[state] for state in self.begin}
        if opened or None in self.first_words:
            raise ValueError(f"a template needs mandatory words at its start and closed regions: {markup[:60]!r}")
        self.known, self.steps = set(self.words), {}

    def after(self, states: frozenset, word: bytes) -> frozenset:
        """All states that ``word`` leads to."""
        key = (states, word if word in self.known else b"")
        if key not in self.steps:
            taken = (s for s in states if s < self.end and self.words[s] in (None, word))
            self.steps[key] = frozenset().union(*(self.reach[s + 1] for s in taken))
        return self.steps[key]


def accepted(runs: Iterable[list[bytes]], automata: list[Automaton]) -> tuple[int, list[tuple[int, int, int]]]:
    """Number of words, and (automaton, first word, last word) of every place that an automaton accepts."""
    begins: dict[bytes, list[int]] = {}
    for which, automaton in enumerate(automata):
        for word in automaton.first_words:
            begins.setdefault(word, []).append(which)
    found, waiting, before = [], [], 0
    for words in runs:
        starts = [(k, automata[k].begin, before + i, i) for i, word in enumerate(words) if word in begins for k in begins[word]]
        started, waiting = waiting + starts, []
        for which, states, first, at in started:
            automaton = automata[which]
            while states and at < len(words) and automaton.end not in states:
                states = automaton.after(states, words[at])
                at += 1
            if automaton.end in states:
                found.append((which, first, before + at - 1))
            elif states:  # goes on in the next run
                waiting.append((which, states, first, 0))
        before += len(words)
    return before, found


def scan(batches: Iterator[pa.RecordBatch], phrases: dict[str, str], templates: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    labels, markups = zip(*phrases.items(), *templates)
    automata = [Automaton(markup) for markup in markups]
    place = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
    for batch in batches:
        counts, named, worded = [], [], []
        for text in texts_of(batch.column("text")):
            count, places = accepted(term_runs(text), automata)
            counts.append(count)
            named.append([{"label": labels[k], "first": i, "last": j} for k, i, j in places if k < len(phrases)])
            worded.append([{"label": labels[k], "first": i, "last": j} for k, i, j in places if k >= len(phrases)])
        columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(named, place), pa.array(worded, place)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "named", "worded"])


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """(doc_id, n_words, named, worded): places of licence phrases and of licence wordings in each text.

    Places count words from 0 and include the last one. ``named`` has every place where a phrase's words
    stand one after the other, ``worded`` every place where a template's mandatory wording matches. One row per
    input row, repeated rows included; a NULL or empty text has no words and no places.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, named {FOUND}, worded {FOUND}"
    return docs.select("doc_id", "text").mapInArrow(partial(scan, phrases=phrases, templates=templates), schema)


def license_digest(found: DataFrame) -> DataFrame:
    """Per document: places and labels of phrases, all labels, and how sure the finding is.

    ``score`` is 1 where a licence's own wording stands, 0.5 where a phrase only names a licence, else 0.
    """

    def labels(*places: str):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{p}.label") for p in places)))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.first").alias("first_word"),
        F.array_max("named.first").alias("last_word"),
        labels("named").alias("base_labels"),
        labels("named", "worded").alias("labels"),
        F.when(F.size("worded") > 0, 1.0).when(F.size("named") > 0, 0.5).otherwise(0.0).alias("score"),
    )
