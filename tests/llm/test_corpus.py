"""Operators over whole corpora against brute force, on invented texts with odd rows among them."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import decontamination, jaccard_join, mixing, repeated_strings, sharding, url_filters
from tarmac.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, chains of edited copies, shared passages, short, empty and missing texts."""
    rng = random.Random(7)
    vocabulary = [f"wörd{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "two words", 4: "Two  words", 5: "x" * 5000}
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([6, 60, 90, 200]))
        found[len(found)] = " ".join(base)
        for _ in range(rng.choice([0, 1, 6])):
            base = list(base)
            for _ in range(max(1, len(base) // 80)):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            found[len(found)] = " ".join(base) if rng.random() < 0.8 else " ".join(base) + "\n" + passage
    return found | {len(found): found[6], len(found) + 1: passage}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", "src0", 1, "x", 2, 3, 4) for k, t in texts.items()]
    further = "keys string, tile int, other_id int, leaked_key int"
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {further}")


def shingle_set(text: str | None) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


@pytest.mark.parametrize("piece", [jaccard_join.PIECE, 2])
def test_similar_groups(docs, texts, monkeypatch, piece):
    monkeypatch.setattr(jaccard_join, "PIECE", piece)
    sets, group = {k: shingle_set(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in texts}
    assert len(set(group.values())) < len(texts) - 20


def all_open_pairs(docs) -> set[tuple[int, int]]:
    """Pairs left for an exact comparison when every text is a component of its own."""
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    signed = docs.select("doc_id", jaccard_join.closed_text(F.col("text")).alias("text")).mapInArrow(
        jaccard_join.signatures, jaccard_join.SIGNATURE.format(id="bigint")
    )
    side = signed.select(F.col("doc_id").alias("node"), F.struct("n_shingles", "bitmap").alias("set"))
    found = jaccard_join.open_pairs(texts.select("node", F.col("node").alias("component")), texts, side, 80)
    return {tuple(pair) for pair in found.collect()}


def test_texts_of_one_template_are_not_all_compared(spark):
    """Three quarters of each text or more are the template; every third has a near copy."""
    rng = random.Random(4)
    template = [f"t{i}" for i in range(150)]
    rows = {i: template + [f"own{i}x{j}" for j in range(rng.choice([30, 45, 60]))] for i in range(400)}
    for i in range(0, 60, 3):
        copy = list(rows[i])
        copy[rng.randrange(len(copy))] = "changed"
        rows[1000 + i] = copy
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in rows.items()], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {k: k - 1000 if k >= 1000 else k for k in rows}
    pairs = all_open_pairs(docs)
    assert {(i, 1000 + i) for i in range(0, 60, 3)} <= pairs and len(pairs) < 2000


def test_open_pairs_lose_no_similar_pair(docs, texts):
    sets = {k: shingle_set(t) for k, t in texts.items()}
    want = {(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    got = all_open_pairs(docs.where(F.col("text").rlike("[^ \\n]")))
    assert len(want) > 30 and want <= got


def test_similar_groups_of_no_rows_and_of_missing_ids(spark, docs):
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (9, "a b c d e f")], "doc_id int, text string")
    assert sorted(tuple(r) for r in jaccard_join.similar_groups(rows.where("doc_id is not null")).collect()) == [(3, 2, 3), (3, 2, 3), (9, 2, 3)]
    assert jaccard_join.similar_groups(rows).where("doc_id is null").first().component_id is None


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(100, 5), (5, 7), (8, 8)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**{i: 10 for i in range(10, 61)}, 5: 5, 7: 5, 100: 5}


def test_remove_repeats(docs, texts):
    seen: set[bytes] = set()
    want = {}
    for k, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        want[k] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in repeated_strings.remove_repeats(docs).collect()}
    assert got == want
    assert repeated_strings.remove_repeats(docs.limit(0)).count() == 0


def test_leaks(spark, texts):
    item = " ".join(f"q{i}" for i in range(20))
    nearly = item.replace("q19", "other")
    half = " ".join(item.split()[:10])
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, f"{long} {item.upper()} {long}"), (2, nearly), (3, half), (4, None), (5, long), (1, f"{long} {item.upper()} {long}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hash", F.lit(1))
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (7, item)], "item_id long, text string").distinct()
    got = {(r.doc_id, r.item_id, r.n_shared) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(1, 7, 16), (2, 7, 15)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [3, 4, 5]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_short_items_are_found_as_a_whole(spark):
    rows = [(1, "a b c d e f"), (2, "A  B"), (3, "b a"), (4, ""), (5, "x a b"), (6, "c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b"), (2, "F"), (3, " "), (4, "b c d e"), (5, "a b c d e")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(1, 1), (2, 1), (5, 1), (1, 2), (6, 2), (1, 4), (1, 5)}


def test_leaves_of_no_weight_take_nothing_from_their_siblings(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "z", 1000)], "top string, low string, tokens long")
    got = {r.low: r.allotted for r in mixing.share_out(leaves, ["top", "low"], {"a/y": 0.0}, 400, 1.0).collect()}
    assert got == pytest.approx({"x": 100, "z": 300})


def test_budget_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, low string, tokens long")
    got = {(r.top, r.low): r.allotted for r in mixing.share_out(leaves, ["top", "low"], {}, 400, 1.0).collect()}
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200})
    got = {(r.top, r.low): r.allotted for r in mixing.share_out(leaves, ["top", "low"], {"a": 9.0}, 1500, 1.0).collect()}
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 490})


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    rows = [(i, "one two three four five", "big" if i < 900 else "small") for i in range(1000)] + [(2000, None, None), (2001, "", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("full", F.lit(5))
    mix = mixing.mix_sources(docs, {"origin": F.col("source")}, {"small": 1.0, "big": 3.0})
    held = {r.origin: (r.tokens, r.ids, r.last) for r in mix.groupBy("origin").agg(F.sum("tokens").alias("tokens"), F.countDistinct("doc_id").alias("ids"), F.max("epoch").alias("last")).collect()}
    assert held == {"big": (3750, 750, 0), "small": (1250, 100, 2)}
    whole = mixing.mix_whole_rows(docs, {"origin": F.col("source")}, {"small": 1.0, "big": 3.0})
    assert whole.columns == docs.columns and whole.select("doc_id").distinct().count() == len(rows)
    assert mixing.mix_sources(docs.limit(0), {"origin": F.col("source")}, {}).count() == 0


def test_whole_rows_meet_the_weights(spark):
    rows = [(i, "one two three four five", "big" if i < 900 else "small") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    levels = {"origin": F.col("source")}

    def held(weights: dict[str, float]) -> dict[str, int]:
        whole = mixing.mix_whole_rows(docs, levels, weights)
        assert whole.select("doc_id").distinct().count() == len(rows)
        return {r.source: r["count"] for r in whole.groupBy("source").count().collect()}

    assert held({}) == {"big": 900, "small": 900}
    assert held({"big": 1.0, "small": 9.0}) == {"big": 900, "small": 1200}  # four epochs at most
    assert held({"big": 9.0, "small": 1.0}) == {"big": 2700, "small": 300}


def test_whole_budget_goes_up_the_tree(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 100)], "top string, low string, tokens long")
    # y needs 100, x is full with 40, and b gets as much as both.
    assert mixing.whole_budget(leaves, ["top", "low"], {}, 4.0) == pytest.approx(280)
    got = {r.low: r.allotted for r in mixing.share_out(leaves, ["top", "low"], {}, 280, 4.0).collect()}
    assert got == pytest.approx({"x": 40, "y": 100, "z": 140})
    assert mixing.whole_budget(leaves.limit(0), ["top", "low"], {}, 4.0) == 0


def test_sharding(spark, docs, texts):
    tree, grown = sharding.REGIONS, {**sharding.REGIONS, **sharding.NEW_REGION}
    ids = spark.range(4000).selectExpr("id as doc_id", "cast(id % 7 as string) as text", "1 as shard")
    rows = sharding.place_on_shards(ids, tree, grown).collect()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) and 400 < len(s) < 600 for s in slots.values()) and len(slots) == 8
    heavier = {"west": tree["west"], "east": {**tree["east"], "rack1": {"s6": 1.0, "s7": 3.0}}}
    moved = {(r.shard, r.grown_shard) for r in sharding.place_on_shards(ids, tree, heavier).collect() if r.shard != r.grown_shard}
    assert moved and all(new >= 4 and (old < 4 or new >= 6) for old, new in moved)
    odd = sharding.place_on_shards(docs, tree).where("doc_id = 0").first()
    assert (odd.size, odd.text_crc32, odd.grown_shard) == (1, 0, None)


def test_copies_of_a_document_are_kept_apart(spark):
    docs = spark.range(2000).selectExpr("id % 500 as doc_id", "'same' as text")
    rows = sorted(sharding.place_on_shards(docs).collect(), key=lambda r: (r.shard, r.slot))
    assert len(rows) == 2000 and [r.slot for r in rows if r.shard == 3] == list(range(sum(r.shard == 3 for r in rows)))
    assert all(a.doc_id != b.doc_id for a, b in zip(rows, rows[1:]) if a.shard == b.shard)
    missing = sharding.place_on_shards(docs.selectExpr("cast(null as bigint) as doc_id", "text")).collect()
    assert sorted(r.slot for r in missing) == list(range(2000)) and len({r.shard for r in missing}) == 1


def test_url_filters(spark):
    def day(n: int) -> dt.datetime:
        return dt.datetime(2025, 1, n)

    captures = [
        (1, "http://a.bad.example/x", day(5)), (2, "http://a.bad.example/x", day(15)), (3, "HTTPS://Bad.Example:80/p/q?z", day(10)),
        (4, "http://notbad.example/", day(5)), (5, None, day(5)), (6, "http://ok.example/ads/1", day(5)), (7, "no url", None),
        (8, "http://bad.example./x", day(5)), (9, "http://dotted.example", day(5)),
    ]
    changes = [
        ("spam", "bad.example", "add", day(2)), ("spam", "bad.example", "remove", day(10)),
        ("ads", "ok.example/ads", "add", day(5)), ("late", "bad.example", "add", day(10)), (None, "notbad.example", "add", day(1)),
        ("spam", "dotted.example.", "add", day(1)),
    ]
    got = url_filters.filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list_name string, name string, action string, changed_at timestamp"),
    )
    assert {r.page_id: r.lists for r in got.collect()} == {1: ["spam"], 2: ["late"], 3: ["late"], 4: [], 5: [], 6: ["ads"], 7: [], 8: ["spam"], 9: ["spam"]}


def test_url_filters_on_repeated_and_missing_rows(spark):
    """Repeated captures keep their rows, further columns do no harm, and either table may be empty."""
    at = dt.datetime(2025, 1, 5)
    captures = spark.createDataFrame([(1, "http://bad.example/", at, "x", 1)] * 2, "page_id long, url string, fetched_at timestamp, name string, lists int")
    changes = spark.createDataFrame([("spam", "bad.example", "add", at, "u")] * 2, "list_name string, name string, action string, changed_at timestamp, url string")
    assert [r.lists for r in url_filters.filter_captures(captures, changes).collect()] == [["spam"]] * 2
    assert [r.blocked for r in url_filters.filter_captures(captures, changes.limit(0)).collect()] == [False] * 2
    assert url_filters.filter_captures(captures.limit(0), changes).count() == 0


def test_known_language_without_labels(spark):
    rows = [(1, "some words", None), (2, "12 + 3", None), (3, None, None), (4, "more words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in kept) == [(1, "some words", None), (4, "more words", None)]


def test_pipeline_keeps_columns_until_the_last_stage(spark, docs, scratch_dir):
    rows, columns = docs, docs.columns
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, scratch_dir)
        assert rows.columns == columns, name
    assert rows.where("text is null").count() == 0
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()
