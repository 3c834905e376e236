"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.text import SPAN_TYPE, apart_from, count_kind, let, matches, spans_text, texts_before

# Possessive quantifiers and look-behinds keep long runs linear; they match what the plain
# patterns match, since a run that fails from its start fails from every later point too.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9.+-])[0-9]{2,5}[\x20/-]?[0-9]{2,5}(?:[\x20/-]?[0-9]{2,5})?(?![0-9.-])"

# Characters of an international account number, by the country code it starts with (ISO 13616).
IBAN_LENGTHS = (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 "
    "EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 "
    "KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 "
    "PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 "
    "VA22 VG24 XK20 YE30"
)


def iban_pattern(lengths: str) -> str:
    """Account numbers as long as their country code says, written in one piece or in groups of four."""
    countries = defaultdict(list)
    for entry in lengths.split():
        countries[int(entry[2:])].append(entry[:2])

    def shape(length: int) -> str:
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:{'|'.join(countries[length])})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"

    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(map(shape, sorted(countries)))})\b"


IBAN = iban_pattern(IBAN_LENGTHS)

IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"

NUMBER_LEAST = 4  # characters of the shortest match of NUMBER

# Words that make a bare number likely to be a phone, account or identity number.
CONTEXT = (
    r"(?i)\b(?:phone|tel|mobile|fax|call|account|iban|passport|ssn|telefon|handy|konto|ausweis"
    r"|téléphone|compte|passeport|teléfono|móvil|cuenta|pasaporte)\b"
)
CONTEXT_REACH = 40

KINDS = ("email", "ip", "card", "phone")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    n = F.length(number)

    def worth(i: Column) -> Column:
        doubled = F.substring(number, i, F.lit(1)).cast("int") * (((n - i) % 2) + 1)
        return let(doubled, lambda d: F.when(d > 9, d - 9).otherwise(d))

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda acc, i: acc + worth(i)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Whether an account number, its first four characters moved last, leaves 1 when divided by 97."""
    compact = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))
    return let(
        moved,
        lambda m: F.aggregate(
            F.sequence(F.lit(1), F.length(m)),
            F.lit(0),
            lambda acc, i: let(
                F.ascii(F.substring(m, i, F.lit(1))),
                lambda c: F.when(c >= 65, (acc * 100 + c - 55) % 97).otherwise((acc * 10 + c - 48) % 97),
            ),
        )
        == 1,
    )


def n_digits(span: Column) -> Column:
    return F.length(digits(span["value"]))


def base_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card numbers and phone numbers that pass their checks."""
    none = F.array().cast(SPAN_TYPE)
    email = F.when(F.contains(text, F.lit("@")), matches(text, EMAIL, "email", 0)).otherwise(none)
    ip = F.filter(matches(text, IP, "ip", 1), lambda s: s["value"].rlike(IP_PARTS))
    card = F.filter(
        matches(text, CARD, "card", 2), lambda s: n_digits(s).between(14, 19) & let(digits(s["value"]), passes_luhn)
    )
    phone = F.when(F.contains(text, F.lit("+")), matches(text, PHONE, "phone", 3)).otherwise(none)
    return F.concat(email, ip, card, F.filter(phone, lambda s: n_digits(s).between(10, 15)))


def scored_numbers(text: Column, threshold: float) -> Column:
    """Bare numbers of 7 to 12 digits whose score, given by the words shortly before them, is high enough."""

    def scored(found: Column) -> Column:
        before = texts_before(text, NUMBER, CONTEXT_REACH, NUMBER_LEAST)
        scores = F.transform(before, lambda b: F.when(b.rlike(CONTEXT), 0.8).otherwise(0.3))
        return let(scores, lambda s: F.filter(found, lambda x, i: n_digits(x).between(7, 12) & (F.get(s, i) >= threshold)))

    none = F.array().cast(SPAN_TYPE)
    return F.when(text.rlike(CONTEXT), let(matches(text, NUMBER, "number", 5), scored)).otherwise(none)


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, base, found): base spans, and all spans including those found by score.

    Account numbers count when their mod-97 check passes. Bare numbers score 0.3, or 0.8 with a
    telling word in the 40 characters before them; those under ``threshold`` are left out. A span
    of these two kinds that overlaps a surer one is left out too. One row per input row, repeated
    rows included; a NULL or empty text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = docs.select(
        "doc_id",
        base_spans(text).alias("base"),
        F.filter(matches(text, IBAN, "iban", 4), lambda s: passes_mod_97(s["value"])).alias("iban"),
        scored_numbers(text, threshold).alias("number"),
    )
    surer = spans.select("doc_id", "base", F.concat("base", apart_from(F.col("iban"), F.col("base"))).alias("sure"), "number")
    return surer.select("doc_id", "base", F.concat("sure", apart_from(F.col("number"), F.col("sure"))).alias("found"))


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Per document: base spans per kind, a digest of the base spans, and all spans as text."""
    return found.select(
        "doc_id",
        *(count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS),
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"),
    )
