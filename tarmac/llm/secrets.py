"""Secrets in texts: strong patterns, and weak candidates whose complementary parts stand near."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.store import stored
from tarmac.llm.text import SPAN_TYPE, count_kind, matches, spans_text

ASSIGN_HEAD = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN = ASSIGN_HEAD + r"[A-Za-z0-9+/_.=-]+"
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

# Weak parts, each harmless by itself.
IDENTIFIER = r"""(?i:\b(?:user(?:name)?|login|client_?id|account|key_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"""\b(?i:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|amqp)://[^\x00-\x20"'<>]+"""
OPAQUE = r"(?:\G|(?<![A-Za-z0-9+/_=-]))(?=[A-Za-z0-9+/_=-]*[0-9])(?=[A-Za-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}+"

KINDS = ("assign", "access", "hex")


def base_spans(text: Column) -> Column:
    """Assignments of 6 or more characters to telling names, access key ids, long hexadecimal runs."""
    assign = F.filter(
        matches(text, ASSIGN, "assign", 0),
        lambda s: F.length(F.regexp_replace(s["value"], "^" + ASSIGN_HEAD, "")) >= 6,
    )
    return F.concat(assign, matches(text, ACCESS, "access", 1), matches(text, HEX, "hex", 2))


def weak_spans(text: Column) -> Column:
    return F.concat(
        matches(text, IDENTIFIER, "identifier", 3),
        matches(text, ENDPOINT, "endpoint", 4),
        matches(text, OPAQUE, "opaque", 5),
    )


def link_parts(parts: DataFrame, reach: int) -> DataFrame:
    """(text_key, linked): weak spans that belong to a credential, per text.

    ``parts`` has one span per row. Every identifier (a name or an access key id) and every endpoint
    opens a scope that reaches ``reach`` characters to either side. When a secret that is no part of
    the opening span itself starts in the scope, the opening span and the weak spans in it are linked.
    Scopes meet spans by an interval join on blocks of ``reach`` characters.
    """

    def block(position: Column) -> Column:
        return F.floor(position / reach)

    kind = F.col("span.kind")
    scopes = parts.where(kind.isin("identifier", "access", "endpoint")).select(
        "text_key",
        F.col("span").alias("opener"),
        F.explode(F.sequence(block(F.col("span.start") - reach), block(F.col("span.end") + reach))).alias("block"),
    )
    others = parts.where(~kind.isin("identifier", "access")).withColumn("block", block(F.col("span.start")))
    inside = F.col("span.start").between(F.col("opener.start") - reach, F.col("opener.end") + reach)
    apart = (F.col("span.start") >= F.col("opener.end")) | (F.col("span.end") <= F.col("opener.start"))
    secret = kind.isin("assign", "hex", "opaque") & (apart | (F.col("opener.kind") != "endpoint"))
    met = scopes.join(others, ["text_key", "block"]).where(inside)
    scoped = met.groupBy("text_key", "opener").agg(F.max(secret).alias("has_secret"), F.collect_set("span").alias("spans"))
    linked = scoped.where("has_secret").select("text_key", F.explode(F.concat("spans", F.array("opener"))).alias("span"))
    return linked.where(~kind.isin(*KINDS)).groupBy("text_key").agg(F.collect_set("span").alias("linked"))


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """(doc_id, base, found): spans of the strong patterns, and all spans including linked weak ones.

    One row per input row, repeated rows included; equal texts are linked once. A NULL or empty
    text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = stored(
        docs.select("doc_id", F.sha2(text, 256).alias("text_key"), base_spans(text).alias("base"), weak_spans(text).alias("weak"))
    )
    parts = (
        spans.where(F.size("weak") > 0)
        .select("text_key", F.explode(F.concat("base", "weak")).alias("span"))
        .distinct()
    )
    linked = stored(link_parts(parts, reach))
    none = F.array().cast(SPAN_TYPE)
    return spans.join(linked, "text_key", "left").select(
        "doc_id", "base", F.concat("base", F.coalesce("linked", none)).alias("found")
    )


def secrets_digest(found: DataFrame) -> DataFrame:
    """Per document: base spans per kind, a digest of the base spans, and all spans as text."""
    return found.select(
        "doc_id",
        *(count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS),
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"),
    )
