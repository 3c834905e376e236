"""Text quality by counts of words and repeats, and by distance from the language's usual text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tarmac.llm.store import stored
from tarmac.llm.text import let, words

# Frequent function words of English, German, French and Spanish, which also tell unlabelled texts apart.
COMMON_WORDS = (
    "the of and to in is that for it was with on "
    "der die und den von zu mit ist nicht ein das im "
    "le la les des et un une du est que dans qui "
    "el los las y en del se con su al lo por"
)
COMMON = tuple(COMMON_WORDS.split())
PER_LANGUAGE = 12  # of them, and of those learned from the texts

# Characters by class: what stands outside all of them (other scripts' signs, controls) is the rest.
CLASSES = {
    "lower": r"\p{Ll}\p{Lo}\p{M}",
    "upper": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "space": r"\x20\x09-\x0D",
    "point": r".,;:!?'\"()-",
    "symbol": r"#*$%&|<>=_/\\@+~^{}\[\]",
}

INDEX_BITS = 27  # positions within a text; the other bits of a packed value hold a hash


def without(text: Column, chars: str) -> Column:
    """``text`` without the characters of a regular expression's character class."""
    return F.regexp_replace(text, f"[{chars}]+", "")


def repeated_window_words(w: Column) -> Column:
    """Words that lie in a 3-word window found twice or more, its first occurrence included."""
    mask = (1 << INDEX_BITS) - 1

    def same(a: Column, b: Column) -> Column:
        """Whether two packed windows are equal; the words decide where the hashes agree."""
        i, j = a.bitwiseAND(mask).cast("int"), b.bitwiseAND(mask).cast("int")
        equal = a.bitwiseXOR(b).between(0, mask)
        for k in range(3):
            equal = equal & (F.get(w, i + k) == F.get(w, j + k))
        return F.coalesce(equal, F.lit(False))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.shiftleft(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), INDEX_BITS),
    )

    def repeated(hashes: Column) -> Column:
        """Positions of the windows that have an equal one."""
        packed = F.transform(hashes, lambda x, i: x.bitwiseOR(i.cast("bigint")))
        return let(
            F.sort_array(packed),
            lambda s: F.transform(
                F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))),
                lambda x: x.bitwiseAND(mask),
            ),
        )

    def covered(at: Column) -> Column:
        """Words in the windows at these ascending positions."""
        steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return total(steps.cast("array<bigint>"))

    none = F.lit(0).cast("bigint")
    return F.when(
        F.size(w) >= 4,
        let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), let(F.sort_array(repeated(h)), covered)).otherwise(none)),
    ).otherwise(none)


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def total(counts: Column, kind: str = "bigint") -> Column:
    return F.aggregate(counts, F.lit(0).cast(kind), lambda acc, x: acc + x)


def class_counts(text: Column, classes: Sequence[str]) -> Column:
    """Characters in each class, then those in none; every class is taken out before the next is counted."""
    if not classes:
        return F.array(F.length(text))
    return let(
        without(text, classes[0]),
        lambda rest: F.concat(F.array(F.length(text) - F.length(rest)), class_counts(rest, classes[1:])),
    )


def learned_words(docs: DataFrame) -> list[str]:
    """The most common words of each labelled language that COMMON doesn't cover.

    These are the PER_LANGUAGE words that most of its texts hold. COMMON covers a language when it
    has at least half of them. Only these few words of each language come to the driver.
    """
    held = docs.where(F.col("lang").isNotNull()).select("lang", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    counted = held.where(F.col("word").rlike(r"^\p{L}+$")).groupBy("lang", "word").agg(F.count("*").alias("texts"))
    most = Window.partitionBy("lang").orderBy(F.desc("texts"), "word")
    top = counted.withColumn("place", F.row_number().over(most)).where(F.col("place") <= PER_LANGUAGE)
    usual = top.groupBy("lang").agg(F.collect_list("word").alias("usual")).collect()
    further = [set(row.usual) - set(COMMON) for row in usual if 2 * len(set(row.usual) & set(COMMON)) < len(row.usual)]
    return sorted(set().union(*further))


def common_word_counts(w: Column, common: Sequence[str]) -> Column:
    """Occurrences of each common word, then of all other words."""
    listed = F.concat(F.lit(" "), F.array_join(F.filter(w, lambda x: x.isin(*common)), "  "), F.lit(" "))
    spaced = F.lit([f" {x} " for x in common])
    counts = let(
        listed,
        lambda s: F.transform(
            spaced, lambda x: (F.octet_length(s) - F.octet_length(F.replace(s, x, F.lit("")))) / F.octet_length(x)
        ),
    )
    return let(counts, lambda c: F.concat(c, F.array(F.size(w) - total(c, "double"))))


def shares(counts: Column) -> Column:
    """Each count's part of their sum; zeros where that is 0."""

    def divided(c: Column) -> Column:
        return let(total(c, "double"), lambda t: F.transform(c, lambda x: F.when(t > 0, x / t).otherwise(0.0)))

    return let(counts, divided)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: 0 for equal ones, 1 for disjoint ones."""

    def part(x: Column, middle: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(total(terms, "double") / 2, F.lit(0.0)))


def text_figures(docs: DataFrame, common: Sequence[str]) -> DataFrame:
    """Per row of ``docs``: doc_id, lang, the counts behind the rules, and both histograms.

    ``common`` has the words of the second histogram; it starts with COMMON.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", "lang", text.alias("text"), words(text).alias("w"))
    return split.select(
        "doc_id",
        "lang",
        F.size("w").cast("bigint").alias("n_words"),
        F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(without(F.col("text"), "#*$%&|<>"))).cast("bigint").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(F.col("w")).alias("n_repeat_words"),
        shares(class_counts(F.col("text"), tuple(CLASSES.values())).cast("array<double>")).alias("class_shares"),
        shares(common_word_counts(F.col("w"), common)).alias("word_shares"),
    )


def likely_language(word_shares: Column) -> Column:
    """Which language's common words a text has most of, as their place in COMMON; NULL if it has none."""
    parts = [
        F.struct(total(F.slice(word_shares, i + 1, PER_LANGUAGE), "double").alias("share"), F.lit(i).alias("place"))
        for i in range(0, len(COMMON), PER_LANGUAGE)
    ]
    return let(F.greatest(*parts), lambda most: F.when(most["share"] > 0, most["place"]))


def language_references(figures: DataFrame, n_common: int) -> DataFrame:
    """(lang, references): the usual shares of each language, and for a NULL language those of all.

    Without any labelled text, texts are grouped by the language whose common words they have most
    of; those with none of these words count only where no text has any.
    """

    def summed(name: str, n: int) -> Column:
        return F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(n)))

    group = F.when(F.col("lang").isNull(), likely_language(F.col("word_shares")))
    usual = stored(
        figures.groupBy("lang", group.alias("likely")).agg(
            shares(summed("class_shares", len(CLASSES) + 1)).alias("classes"),
            shares(summed("word_shares", n_common + 1)).alias("words"),
        )
    )
    reference = F.struct("classes", "words")
    surest = F.when(F.col("lang").isNotNull(), 0).when(F.col("likely").isNotNull(), 1).otherwise(2)
    by_rank = usual.groupBy(surest.alias("rank")).agg(F.collect_list(reference).alias("references"))
    for_all = by_rank.agg(F.min_by("references", "rank").alias("references")).where(F.col("references").isNotNull())
    own = usual.where(F.col("lang").isNotNull()).select("lang", F.array(reference).alias("references"))
    return own.union(for_all.select(F.lit(None).cast("string").alias("lang"), "references"))


def judge_quality(docs: DataFrame, min_words: int = 50, max_distance: float = 0.43) -> DataFrame:
    """Per row of ``docs``: its counts, whether the base rules fail it, and whether it is kept.

    Base rules: at least ``min_words`` words, and at most half of them in repeated 3-word
    windows. What passes is compared with all texts of its language: by character classes, and by
    common words (COMMON, and those learned for further languages). Where the two distances from the
    language's shares add up to more than ``max_distance``, it isn't kept. A text whose language is
    NULL is compared with every language and judged by the nearest. NULL texts count as empty. One row per input row, repeated rows included.
    """
    common = [*COMMON, *learned_words(docs)]
    figures = stored(text_figures(docs, common))
    references = stored(language_references(figures.where(F.col("n_words") >= min_words), len(common))).withColumnRenamed("lang", "of")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))

    def distances(reference: Column) -> Column:
        by_class = jensen_shannon(F.col("class_shares"), reference["classes"])
        by_word = jensen_shannon(F.col("word_shares"), reference["words"])
        return let(
            F.struct(by_class.alias("c"), by_word.alias("w")),
            lambda d: F.struct((d["c"] + d["w"]).alias("sum"), d["c"].alias("class_distance"), d["w"].alias("word_distance")),
        )

    return (
        figures.join(references, F.col("lang").eqNullSafe(F.col("of")), "left")
        .withColumn("nearest", F.array_min(F.transform("references", distances)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & F.coalesce(F.col("nearest.sum") <= max_distance, F.lit(True))).alias("kept"),
            "nearest.class_distance", "nearest.word_distance",
        )
    )
