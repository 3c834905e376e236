"""Licence scans, lexical search and conversation repair against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from functools import cache

import pytest

from tarmac.llm import conversation_repair, lexical_search, terms
from tarmac.llm.licenses import Automaton, accepted, find_licenses, license_digest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(params=[terms.PIECE, 7])
def piece(request, monkeypatch):
    """Texts are read in one piece, and in many."""
    monkeypatch.setattr(terms, "PIECE", request.param)
    return request.param


def test_words_in_pieces(piece):
    for text in ("", "…", "Écoute, ÉCOUTE: a1 B2-c3_d4!", "x" * 50 + " y", " \n" * 20):
        assert [w.decode() for run in terms.term_runs(text.encode()) for w in run] == words_of(text)


def test_automata(piece):
    nested = "a b <<beginOptional>>c <<beginOptional>>d<<endOptional>><<endOptional>> e"
    replaceable = "a <<var;name=x;original=z>> b"
    cases = {
        nested: (["A, b e", "a b c e!", "a b c d e"], ["a b d e x", "a b c", "b e", ""]),
        replaceable: (["a b", "a one b", "a " + "any " * 40 + "b"], ["a c", "a " + "any " * 41 + "b", ""]),
    }
    for markup, (good, bad) in cases.items():
        for text in good + bad:
            count, found = accepted(terms.term_runs(f"a b a {text}".encode()), [Automaton(markup)])
            last = len(words_of(text)) + 2
            assert count == last + 1 and any(span[1:] == (3, last) for span in found) == (text in good), text
    for wrong in ("<<beginOptional>>a<<endOptional>> <<var>> b", "<<var>> a", "a <<beginOptional>> b", ""):
        with pytest.raises(ValueError):
            Automaton(wrong)


def test_license_places(spark):
    rng = random.Random(3)
    vocabulary = "gnu general public license apache cc by mit licensed under the version 3 é".split()
    texts = [None, "", "...", "Licensed under CC BY-NC 4.0.", "This is licensed under the GNU General Public License, version 3."]
    texts += [" ".join(rng.choices(vocabulary, k=400)).upper() for _ in range(20)] + ["cc by " * 300_000]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words int, named string")
    phrases = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    got = {r.doc_id: r for r in license_digest(find_licenses(docs)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        places = [(k, label) for label, p in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(places))
        assert (got[i].first_word, got[i].last_word) == (min(starts, default=None), max(starts, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(got[i].base_labels.split(",")) <= set(got[i].labels.split(","))
    assert (got[3].labels, got[3].score, got[0].score) == ("cc-by,cc-by-nc-4.0", 1.0, 0.0)
    assert got[4].labels == "gpl,gpl-3.0"
    assert find_licenses(docs.limit(0)).count() == 0


def best_repair(symbols: list[tuple[str, str]]) -> tuple[int, str, str]:
    """(cost, audit, roles left) by trying all edits."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[int, str, str]:
        found = [(0, "", "")] if i == len(symbols) and last in ("", "a") else []
        if inserted < 3:
            found += [step(5, "I", r, rest(i, follows[last, r], inserted + 1)) for r in "ua" if (last, r) in follows]
        if i < len(symbols):
            role, fault = symbols[i]
            found.append(step(2, "D", "", rest(i + 1, last, 0)))
            if fault in ("", "truncated"):
                extra = 5 * bool(fault)
                found += [step(extra, "K", role, rest(i + 1, follows[last, role], 0))] if (last, role) in follows else []
                found += [step(1 + extra, "R", r, rest(i + 1, follows[last, r], 0)) for r in "ua" if (last, r) in follows]
        return min(found, default=(math.inf, "", ""))

    def step(cost: int, edit: str, role: str, after: tuple[int, str, str]) -> tuple[int, str, str]:
        return cost + after[0], edit + after[1], role + after[2]

    return rest(0, "", 0)


@pytest.mark.parametrize("bits", [12, 1])
def test_repair(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", bits)
    rng = random.Random(12)
    texts = ["Hello.", "And then?", "cut off", "cut off ", "\t \n", "", None, "Fine!  \n", "Ünï."]
    rows = []
    for conv in range(250):
        for turn in range(rng.choice([1, 2, 3, 6, 9])):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            text = rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}."
            rows.append((conv, rng.choice([turn, turn, turn, turn + 2, None]), role, text, 7))
    rows += [(None, 1, "user", "No id.", 7)] + [(900, i, "user" if i < 300 else "assistant", f"{i}.", 7) for i in range(600)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    got = {r.conv_id: r for r in conversation_repair.repair_report(turns).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv in got:
        spaced = [(turn, role or " ", text if text is not None else " ") for c, turn, role, text, _ in rows if c == conv]
        spaced.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        symbols, seen = [], set()
        for _, role, text in spaced:
            fault = "blank" if not text.strip(" \t\n") else "duplicate" if (role, text) in seen else ""
            seen.add((role, text))
            symbols.append((role[0], fault or "truncated" * (text.rstrip(" \t\n")[-1:] not in ".!?")))
        cost, audit, _ = best_repair(tuple(symbols)) if len(symbols) < 20 else (got[conv].cost, got[conv].audit, "")
        lines, last, at = [], "", 0
        for edit in audit:
            _, role, text = spaced[at] if at < len(spaced) else (None, "", "")
            at += edit != "I"
            if edit != "D":
                role = role if edit == "K" else "assistant" if last == "u" else "user"
                lines.append(f"{role}:{'' if edit == 'I' else text}")
                last = role[0]
        numbers = {t for t, _, _ in spaced if t is not None}
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(symbols, symbols[1:]))
        counts = [sum(f == fault for _, f in symbols) for fault in ("blank", "duplicate", "truncated")]
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        want = (conv, gaps, *counts, illegal, cost, audit, digest)
        assert tuple(got[conv]) == want, (symbols, spaced)
    assert got[900].cost == 300  # every second turn changes its role
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0


def test_long_runs_cost_what_single_turns_cost():
    for symbol in conversation_repair.KIND:
        single = conversation_repair.AT_END
        for _ in range(1000):
            single = conversation_repair.before_run(symbol, 1, single)
        assert (conversation_repair.before_run(symbol, 1000, conversation_repair.AT_END) == single).all()


def ranking(docs: dict, items: dict, most: int) -> set[tuple]:
    counts = {k: words_of(t) for k, t in docs.items()}
    documents, length = sum(map(bool, counts.values())), sum(map(len, counts.values()))
    found = set()
    for item, text in items.items():
        scores = dict.fromkeys(counts, 0)
        for word in set(words_of(text)):
            df = sum(word in words for words in counts.values())
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
            for k, words in counts.items():
                tf = words.count(word)
                if tf:
                    scores[k] += weight * (1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * len(words) * documents // length)))
        best = sorted((-score, k) for k, score in scores.items() if score > 0)[:most]
        found |= {(item, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize(("cell", "summarized", "in_a_pass"), [(1024, 16, 200_000), (8, 2, 20)])
def test_search(spark, monkeypatch, cell, summarized, in_a_pass):
    for name, value in {"CELL": cell, "SUMMARIZED": summarized, "PASS_WORDS": in_a_pass}.items():
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(5)
    vocabulary = [f"wörd{i}" for i in range(120)]
    likely = [1 / (i + 1) for i in range(120)]
    docs = {i: " ".join(rng.choices(vocabulary, likely, k=rng.choice([3, 20, 80]))) for i in range(300)}
    docs |= {300: None, 301: "", 302: "?!", 303: docs[5], 304: docs[5], 305: "Wörd7 " * 5000, 306: docs[5]}
    items = {i: " ".join(rng.choices(vocabulary, k=8)) for i in range(12)} | {12: None, 13: "unheard", 14: docs[5]}
    rows = spark.createDataFrame([(k, t, 1, 2) for k, t in docs.items()], "doc_id long, text string, n int, words int").repartition(3)
    wanted = spark.createDataFrame([(k, t, 0) for k, t in items.items()] + [(14, docs[5], 0)], "item_id long, text string, rank int")
    got = [tuple(r) for r in lexical_search.rank_documents(rows, wanted).collect()]
    assert len(got) == len(set(got)) and set(got) == ranking(docs, items, 10)
    assert lexical_search.rank_documents(rows.limit(0), wanted).count() == 0
    assert lexical_search.rank_documents(rows, wanted.limit(0)).count() == 0


def test_search_ranks_documents_without_an_id_last(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one two"), (3, "three")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one"), (1, "two")], "item_id long, text string")
    got = {(r.item_id, r.rank): r.doc_id for r in lexical_search.rank_documents(docs, items).collect()}
    assert got == {(None, 1): 4, (None, 2): None, (1, 1): 4, (1, 2): None}
