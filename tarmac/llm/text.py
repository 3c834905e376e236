"""Column expressions over whole texts: words, shingles, pattern matches with positions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"

#: A match within a text: code points, end exclusive. ``rank`` orders kinds that start together.
SPAN_TYPE = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Words of a text: what stands between ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def running_totals(values: Column, block: int = 256) -> Column:
    """Inclusive running totals of a bigint array, in time near to linear in its length."""
    zero = F.array(F.lit(0).cast("bigint"))

    def totals(xs: Column) -> Column:
        """With a leading 0."""
        return F.aggregate(xs, zero, lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))

    def over_blocks(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda b: F.element_at(b, -1))
        return let(
            totals(ends),
            lambda before: F.flatten(
                F.transform(blocks, lambda b, i: F.transform(F.slice(b, 2, block), lambda x: x + F.get(before, i)))
            ),
        )

    def in_blocks(xs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(xs), F.lit(1)), F.lit(block))
        return F.transform(starts, lambda s: totals(F.slice(xs, s, block)))

    return let(let(values, in_blocks), over_blocks)


def matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as SPAN_TYPE; positions in code points."""

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), lambda g: F.length(g).cast("bigint"))
        steps = let(
            gaps,
            lambda g: F.transform(
                found, lambda _, i: F.get(g, i) + F.coalesce(F.length(F.get(found, i - 1)), F.lit(0))
            ),
        )
        return let(
            running_totals(steps),
            lambda starts: F.transform(
                found,
                lambda value, i: F.struct(
                    F.get(starts, i).alias("start"),
                    F.lit(rank).alias("rank"),
                    (F.get(starts, i) + F.length(value)).alias("end"),
                    F.lit(kind).alias("kind"),
                    value.alias("value"),
                ),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(F.array().cast(SPAN_TYPE)),
    )


def texts_before(text: Column, pattern: str, reach: int, least: int) -> Column:
    """The ``reach`` characters before each match of ``pattern``, or fewer at the start of the text.

    Matches are at least ``least`` characters long. Each part of the text is read once, so the time
    is linear in its length, which a ``substring`` per match would not be.
    """
    within = -(-reach // least)  # earlier matches that can lie within reach

    def joined(tails: Column, found: Column) -> Column:
        parts = F.zip_with(F.slice(tails, F.lit(1), F.size(found)), found, lambda gap, value: F.concat(gap, value))
        return let(
            parts,
            lambda p: F.transform(
                found,
                lambda _, i: F.right(
                    F.concat(
                        F.array_join(F.slice(p, F.greatest(i - within, F.lit(0)) + 1, F.least(i, F.lit(within))), ""),
                        F.get(tails, i),
                    ),
                    F.lit(reach),
                ),
            ),
        )

    tails = F.transform(F.split(text, pattern), lambda gap: F.right(gap, F.lit(reach)))
    return let(tails, lambda t: let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: joined(t, found)))


def count_below(ascending: Column, bound: Column) -> Column:
    """How many values of an ascending array are less than ``bound``, by binary search."""
    steps = F.array(*(F.lit(1 << k) for k in range(27, -1, -1)))
    return F.aggregate(
        steps, F.lit(0), lambda found, step: F.when(F.get(ascending, found + step - 1) < bound, found + step).otherwise(found)
    )


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``.

    A span overlaps as many others as start before its end, less those that end before it starts.
    """

    def apart(xs: Column, starts: Column, ends: Column) -> Column:
        return F.filter(xs, lambda s: count_below(starts, s["end"]) == count_below(ends, s["start"] + 1))

    def compared(both: Column) -> Column:
        xs, ys = both["spans"], both["others"]
        sides = F.struct(F.sort_array(ys["start"]).alias("starts"), F.sort_array(ys["end"]).alias("ends"))
        return F.when((F.size(xs) == 0) | (F.size(ys) == 0), xs).otherwise(
            let(sides, lambda side: apart(xs, side["starts"], side["ends"]))
        )

    return let(F.struct(spans.alias("spans"), others.alias("others")), compared)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then rank, joined by commas."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
