"""Strict text -> value casts that turn bad input into NULL instead of failing the job.

Spark 4 runs with ANSI mode, where a plain ``cast`` throws on text such as
``n/a``; a plain non-ANSI cast, on the other hand, accepts forms the feed never
means (``1e5``, ``NaN``, ``1.0d``).  These helpers accept exactly a decimal
number (optional sign, digits, optional fraction) with surrounding blanks, and
dates only as ``yyyy-MM-dd``.  All of them are built-in expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import quote_name

# A decimal number: optional sign, then digits with an optional fraction, or a bare fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# The only accepted date layout.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Text of up to so many characters is told apart from every other such number as a double too.
EXACT_DIGITS = 15


def _text(name: str) -> str:
    return f"trim({quote_name(name)})"


def _decimal_text_sql(name: str) -> str:
    t = _text(name)
    return f"CASE WHEN length({t}) > 0 AND length(translate({t}, '0123456789+-.', '')) = 0 THEN {t} END"


def parse_decimal_number(name: str) -> Column:
    """The trimmed text of column ``name`` when it is a decimal number, else NULL.

    Text made only of digits, signs and points is passed on; the casts that
    follow reject malformed arrangements such as ``1-2`` or ``.``.  This
    character check replaces a regular expression per value, which costs
    several times more on wide numeric feeds.  Each helper here is one SQL
    expression, so a projection over dozens of columns is cheap to build.
    """
    return F.expr(_decimal_text_sql(name))


def number_sql(name: str) -> str:
    """SQL of ``parse_number``, for building larger expressions."""
    return f"try_cast({_decimal_text_sql(name)} AS DOUBLE)"


def integer_sql(name: str, type_name: str = "int") -> str:
    """SQL of ``parse_integer``, for building larger expressions."""
    return (
        f"CASE WHEN length({quote_name(name)}) <= {EXACT_DIGITS} THEN try_cast({number_sql(name)} AS {type_name}) "
        f"ELSE try_cast(try_cast({_decimal_text_sql(name)} AS DECIMAL(38,18)) AS {type_name}) END"
    )


def date_sql(name: str) -> str:
    """SQL of ``parse_date``, for building larger expressions.

    The cast also takes shorter and padded forms; none of those has ten characters, dashes in these places
    and a digit at the end.
    """
    s = quote_name(name)
    return (
        f"CASE WHEN length({s}) = 10 AND substr({s}, 5, 1) = '-' AND substr({s}, 8, 1) = '-' "
        f"AND right({s}, 1) BETWEEN '0' AND '9' THEN try_cast({s} AS DATE) END"
    )


def parse_number(name: str) -> Column:
    """Text -> double; blanks around the number are ignored, anything else is NULL."""
    return F.expr(number_sql(name))


def parse_integer(name: str, type_name: str = "int") -> Column:
    """Text -> int or bigint, truncating a fraction toward zero (``946.00`` -> 946).

    Long text goes through ``decimal(38,18)`` so that bigint-sized values keep
    every digit; that is several times slower, so short text is read as a double,
    which holds it exactly enough.  A value outside the target range becomes NULL.
    """
    return F.expr(integer_sql(name, type_name))


def parse_date(name: str) -> Column:
    """Text in ``yyyy-MM-dd`` form -> date; any other text or an invalid day is NULL."""
    return F.expr(date_sql(name))
