"""Exact ratios rounded half away from zero.

Percentages and averages are reported with a fixed number of decimals.  Doing
``round(100 * a / b, 2)`` on doubles rounds the binary approximation of the
quotient, which lands on the wrong side of a half for some inputs.  Here the
quotient is never formed as a double: with ``s = 10**decimals`` the result is
``floor((2*s*scale*|n| + d) / (2*d)) / s``, computed on decimals with an exact
floor division.  That is exact for every count and for sums of values with up
to six decimals.  The expression runs on aggregated rows only, so its cost
does not grow with the fact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_divide(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for ``a >= 0`` and ``b > 0``, as ``decimal(38,0)``.

    ``a - a % b`` is an exact multiple of ``b``, so the decimal division that
    follows has an integral result and cannot be rounded the wrong way.
    """
    return ((a - a % b) / b).cast("decimal(38,0)")


def _millionths(value: Column) -> Column:
    """A number with up to six decimals as a whole number of millionths."""
    return (value.cast("decimal(32,6)") * F.lit(10**6)).cast("decimal(38,0)")


def exact_ratio(numerator: Column, denominator: Column, decimals: int, scale: int = 1) -> Column:
    """``round(scale * numerator / denominator, decimals)``, exact, halves away from zero.

    Both are counts or sums with up to six decimals.  NULL when the denominator
    is 0, negative or NULL, or when the numerator is NULL.
    """
    s = 10 ** decimals
    n, d = _millionths(numerator), _millionths(denominator)
    twice = (d * F.lit(2)).cast("decimal(38,0)")
    magnitude = (F.abs(n) * F.lit(2 * s * scale) + d).cast("decimal(38,0)")
    q = _floor_divide(magnitude, twice).cast("double") / F.lit(float(s))
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def ratio_key(numerator: Column, denominator: Column) -> Column:
    """A sortable value of ``numerator / denominator``, equal for equal fractions only.

    For counts with ``0 <= numerator <= denominator``.  Two such fractions of 64-bit counts can agree in every digit
    that a double holds; they differ within their first 36 decimals, which are found by long division.
    """
    shift, whole = F.lit(Decimal(10**18)), denominator.cast("decimal(19,0)")
    first = (numerator.cast("decimal(19,0)") * shift).cast("decimal(38,0)")
    second = ((first % whole).cast("decimal(19,0)") * shift).cast("decimal(38,0)")
    return F.when(denominator > 0, F.struct(_floor_divide(first, whole), _floor_divide(second, whole)))
