"""Repairing the structure of conversations: the cheapest edits that make roles alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Each turn becomes one symbol of its role and its first fault, so a conversation becomes a
string. Equal neighbouring symbols form a run, which a power of the symbol's min-plus transition crosses at
once; powers of two are kept. Walking back over the runs gives the least cost to go from everywhere; walking
forward again picks the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.store import stored

#: Symbols by role (rows: other, system, user, assistant) and by fault.
FAULTS = ("clean", "blank", "duplicate", "truncated")
SYMBOLS = {"": "obdt", "s": "SBDT", "u": "0123", "a": "4567"}
KIND = {symbol: (role, fault) for role, symbols in SYMBOLS.items() for symbol, fault in zip(symbols, FAULTS)}

RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn costs nothing

# What the repaired turns so far end with; a conversation may end where it is empty or answered.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
#: The state after one more user or assistant turn, whichever fits, and that turn's role.
NEXT = {EMPTY: (ASKED, "u"), SYSTEM: (ASKED, "u"), ASKED: (ANSWERED, "a"), ANSWERED: (ASKED, "u")}
AT_END = np.array([0.0, 2 * INSERT, INSERT, 0.0])

#: Up to 2 to this power turns form one piece of a conversation's string.
PIECE_BITS = 12

PLAN = "conv_id {id}, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, pieces array<struct<first:bigint,audit:string,turns:array<string>>>"


def kept_state(state: int, role: str) -> int | None:
    """The state after a turn that keeps its role, if it may stand there."""
    if role == "s":
        return SYSTEM if state == EMPTY else None
    return NEXT[state][0] if role == NEXT[state][1] else None


def choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of a turn without insertions, in ASCII order of the edits."""
    role, fault = KIND[symbol]
    yield "D", DELETE, state
    if fault in ("clean", "truncated"):
        extra = TRUNCATED if fault == "truncated" else 0
        if (kept := kept_state(state, role)) is not None:
            yield "K", extra, kept
        yield "R", RETYPE + extra, NEXT[state][0]


@cache
def transition(symbol: str, log_length: int) -> np.ndarray:
    """Least costs from state to state over ``2 ** log_length`` turns of one symbol, insertions before each included."""
    if log_length:
        half = transition(symbol, log_length - 1)
        return (half[:, :, None] + half[None]).min(axis=1)
    costs = np.full((4, 4), np.inf)
    for state in range(4):
        inserted, at = 0, state
        while inserted <= 2 * INSERT:
            for _, cost, to in choices(symbol, at):
                costs[state, to] = min(costs[state, to], inserted + cost)
            inserted, at = inserted + INSERT, NEXT[at][0]
    return costs


def before_run(symbol: str, length: int, after: np.ndarray) -> np.ndarray:
    """Least costs to go from each state before a run, given those after it."""
    for log_length in range(length.bit_length()):
        if length >> log_length & 1:
            after = (transition(symbol, log_length) + after).min(axis=1)
    return after


def edits(symbols: str, after: np.ndarray, state: int) -> tuple[list[tuple[str, str]], int]:
    """Per turn its edits and the turns it leaves, and the last state.

    Turns left are written ``k`` when kept, ``U`` or ``A`` when given that role, ``u`` or ``a`` when inserted. Of
    equally cheap edits those come that are least in ASCII order.
    """
    runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
    ends = [after]
    for symbol, length in reversed(runs[1:]):
        ends.append(before_run(symbol, length, ends[-1]))
    found = []
    for symbol, length in runs:
        costs = [ends.pop()]
        for _ in range(length):
            costs.append(before_run(symbol, 1, costs[-1]))
        costs.reverse()
        for now, later in zip(costs, costs[1:]):
            audit = left = ""
            while True:
                options = {edit: to for edit, cost, to in choices(symbol, state) if cost + later[to] == now[state]}
                to, role = NEXT[state]
                if "D" not in options and INSERT + now[to] == now[state]:
                    audit, left, state = audit + "I", left + role, to
                    continue
                edit = min(options)
                audit, left, state = audit + edit, left + {"D": "", "K": "k", "R": role.upper()}[edit], options[edit]
                break
            found.append((audit, left))
    return found, state


def plan(pieces: list[tuple[int, str]]) -> dict:
    """Faults, least cost and edits of a conversation, given as (place of the first turn, symbols) in order."""
    ends = [AT_END]
    for _, symbols in reversed(pieces):
        after = ends[-1]
        for symbol, run in reversed([(symbol, len(list(run))) for symbol, run in groupby(symbols)]):
            after = before_run(symbol, run, after)
        ends.append(after)
    cost, state, done = int(ends.pop()[EMPTY]), EMPTY, []
    for first, symbols in pieces:
        found, state = edits(symbols, ends.pop(), state)
        done.append({"first": first, "audit": "".join(a for a, _ in found), "turns": [t for _, t in found]})
    while AT_END[state]:
        state, role = NEXT[state]
        done[-1]["audit"] += "I"
        done[-1]["turns"][-1] += role
    counts, illegal, last = dict.fromkeys(FAULTS, 0), 0, None
    for _, symbols in pieces:
        for symbol in symbols:
            role, fault = KIND[symbol]
            counts[fault] += 1
            illegal += last is not None and last + role not in ("su", "ua", "au")
            last = role
    return {**counts, "illegal": illegal, "cost": cost, "pieces": done}


def plan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece = pa.struct([("first", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(pa.string()))])
    for batch in batches:
        plans = [plan([(p["first"], p["symbols"]) for p in pieces.as_py()]) for pieces in batch.column("pieces")]
        names = ["blank", "duplicate", "truncated", "illegal", "cost"]
        columns = [pa.array([p[name] for p in plans], pa.int64()) for name in names]
        columns.append(pa.array([p["pieces"] for p in plans], pa.list_(piece)))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", *names, "pieces"])


def in_order(turns: DataFrame) -> DataFrame:
    """All turns with their ``place``, a number that grows along each conversation.

    Turns are dealt to tasks by ranges, so a long conversation is spread over many of them.
    """
    text, role = (F.coalesce(c, F.lit(" ")) for c in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    placed = dealt.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id())
    return stored(placed.withColumn("said", F.md5("text")))


def with_symbols(placed: DataFrame) -> DataFrame:
    """(conv_id, place, symbol): role and first fault of each turn, blank before repeated before truncated."""
    repeated = placed.groupBy("conv_id", "role", "said").agg(F.min("place").alias("earliest"), F.count("*").alias("times"))
    repeated = repeated.where("times > 1").toDF("in_conv", "by_role", "again", "earliest", "times")
    same = F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("role") == F.col("by_role")) & (F.col("said") == F.col("again"))
    text, role = F.col("text"), F.col("role")
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), 1)
        .when(F.col("place") > F.col("earliest"), 2)
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3)
        .otherwise(0)
    )
    of_role = F.lit(SYMBOLS[""])
    for initial in "sua":
        of_role = F.when(role.startswith(initial), SYMBOLS[initial]).otherwise(of_role)
    symbol = F.substring(of_role, fault + 1, F.lit(1))
    return placed.join(repeated, same, "left").select("conv_id", "place", symbol.alias("symbol"))


def plan_repairs(placed: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation.

    Only its string of symbols, as long as the audit, is put together in one task, never its texts.
    """
    symbol = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    pieces = with_symbols(placed).groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(symbol.alias("held"))
    joined = F.struct(F.col("held")[0]["place"].alias("first"), F.array_join("held.symbol", "").alias("symbols"))
    whole = pieces.select("conv_id", joined.alias("piece")).groupBy("conv_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    return stored(whole.mapInArrow(plan_all, PLAN.format(id=placed.schema["conv_id"].dataType.simpleString())))


def repaired_turns(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the turns that a repair leaves; ``place`` orders them."""
    piece = plans.select(F.explode("pieces").alias("piece"))
    left = piece.select("piece.first", F.posexplode("piece.turns").alias("nth", "marks")).where("marks <> ''")
    left = left.select((F.col("first") + F.col("nth")).alias("place"), F.split("marks", "").alias("marks"))

    def turn(mark: Column, nth: Column) -> Column:
        role = F.when(mark == "k", F.col("role")).when(F.lower(mark) == "u", "user").otherwise("assistant")
        text = F.when(mark.isin("u", "a"), "").otherwise(F.col("text"))
        return F.struct(F.struct("place", nth.alias("nth")).alias("place"), role.alias("role"), text.alias("text"))

    return placed.join(left, "place").select("conv_id", F.inline(F.transform("marks", turn)))


def digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each conversation's lines, which come one conversation after the other and in order."""
    last, digest = None, None

    def row(conv_id: pa.Scalar, value: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv_id.as_py()], conv_id.type), pa.array([value])], names=["conv_id", "sha256"])

    for batch in batches:
        done = []
        for conv_id, line in zip(batch.column("conv_id"), batch.column("line")):
            if digest is None or conv_id != last:
                if digest is not None:
                    done.append(row(last, digest.hexdigest()))
                last, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_py().encode())
        yield from done
    if digest is not None:
        yield row(last, digest.hexdigest())


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, read as a stream."""
    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
    return ordered.mapInArrow(digest_lines, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def turn_gaps(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps): numbers missing between a conversation's least and greatest turn."""
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"))


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest repair and a digest of the repaired turns.

    Turns are taken by ``turn``, missing ones first; turns with equal numbers by role, then by text. A missing role
    or text counts as one space: such a role fits nowhere, such a text is blank. Rows without ``conv_id`` are one
    conversation.
    """
    placed = in_order(turns)
    plans = plan_repairs(placed)
    faults = plans.select("conv_id", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("pieces.audit", "").alias("audit"))
    parts = [turn_gaps(placed), faults, conversation_digests(repaired_turns(placed, plans))]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    counts = [F.max(c).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")]
    no_turns = F.lit(hashlib.sha256().hexdigest())
    return together.groupBy("conv_id").agg(*counts, F.coalesce(F.max("sha256"), no_turns).alias("repaired_sha256"))
