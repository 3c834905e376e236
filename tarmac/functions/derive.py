"""Derived flight attributes, each a single built-in Column expression.

Thresholds and labels default to the curated fact's definitions; all of them
are parameters so that a caller can re-band without copying code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import CAUSES, quote_name

# Severity bands of the arrival delay: (inclusive upper bound in minutes, label).
# Delays above the last bound fall in EXTREME_LABEL.
DELAY_BANDS: tuple[tuple[float, str], ...] = (
    (0, "On-Time"),
    (15, "Minor (1-15 min)"),
    (60, "Moderate (16-60 min)"),
    (180, "Severe (1-3 hrs)"),
)
EXTREME_LABEL = "Extreme (3+ hrs)"
CANCELLED_LABEL = "Cancelled"
UNKNOWN_LABEL = "Unknown"
# primary_delay_cause for a flight that arrived on time, and for a late one without cause minutes.
NO_DELAY_LABEL = "None"
NO_CAUSE_LABEL = "Other"

# Weekday names for the feed's dayofweek 1..6 (1 = Sunday); any other value is the last name.
WEEKDAY_NAMES: tuple[str, ...] = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
WEEKDAY_FALLBACK = "Saturday"
WEEKEND_DAYS: tuple[int, ...] = (1, 7)

# Month names for 1..11; any other value, NULL included, is the last name.
MONTH_NAMES: tuple[str, ...] = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November",
)
MONTH_FALLBACK = "December"

ON_TIME_MINUTES = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _lookup(key: Column, names: Sequence[str], fallback: str) -> Column:
    """``names[key - 1]`` for 1 <= key <= len(names), else ``fallback`` (NULL included).

    The map literal is one SQL expression, so building it costs one call to Spark.
    """
    entries = ", ".join(f"{i}, {_sql_text(name)}" for i, name in enumerate(names, start=1))
    return F.coalesce(F.try_element_at(F.expr(f"map({entries})"), key), F.lit(fallback))


def is_on_time(arr_delay: Column | str = "arr_delay", limit: float = ON_TIME_MINUTES) -> Column:
    """Arrival delay at most ``limit`` minutes; a NULL delay is not on time.

    Cancellation is not consulted: a cancelled flight with a small delay counts as on time.
    """
    return F.coalesce(_col(arr_delay) <= F.lit(limit), F.lit(False))


def is_cancelled(cancelled: Column | str = "cancelled") -> Column:
    """True only when the cancelled indicator is exactly 1."""
    return _col(cancelled).eqNullSafe(F.lit(1.0))


def is_diverted(diverted: Column | str = "diverted") -> Column:
    """True only when the diverted indicator is exactly 1."""
    return _col(diverted).eqNullSafe(F.lit(1.0))


def delay_category(
    cancelled: str = "cancelled",
    arr_delay: str = "arr_delay",
    bands: Sequence[tuple[float, str]] = DELAY_BANDS,
    extreme: str = EXTREME_LABEL,
) -> Column:
    """Severity band: Cancelled, Unknown (NULL delay), then the first band whose bound holds.

    Built as one SQL ``CASE`` over the named columns (one call to Spark).
    """
    d = quote_name(arr_delay)
    branches = [
        f"WHEN {quote_name(cancelled)} = 1.0 THEN {_sql_text(CANCELLED_LABEL)}",
        f"WHEN {d} IS NULL THEN {_sql_text(UNKNOWN_LABEL)}",
    ]
    branches += [f"WHEN {d} <= {bound!r} THEN {_sql_text(label)}" for bound, label in bands]
    return F.expr(f"CASE {' '.join(branches)} ELSE {_sql_text(extreme)} END")


def primary_delay_cause(
    cancelled: str = "cancelled",
    arr_delay: str = "arr_delay",
    causes: Sequence[tuple[str, str]] = CAUSES,
) -> Column:
    """Main cause of a late flight: the largest positive cause column, ties to the earliest.

    Cancelled flights are 'Cancelled'; a delay <= 0 is 'None' (a NULL delay skips
    that rule); a late flight with no positive cause is 'Other'.  The cause
    columns must already be NULL-free.  Built as one SQL ``CASE`` over the named
    columns (one call to Spark).
    """
    top = f"greatest({', '.join(quote_name(c) for c, _ in causes)})"
    picks = " ".join(
        f"WHEN {quote_name(c)} = {top} AND {top} > 0 THEN {_sql_text(label)}" for c, label in causes
    )
    return F.expr(
        f"CASE WHEN {quote_name(cancelled)} = 1.0 THEN {_sql_text(CANCELLED_LABEL)} "
        f"WHEN {quote_name(arr_delay)} <= 0 THEN {_sql_text(NO_DELAY_LABEL)} "
        f"ELSE CASE {picks} ELSE {_sql_text(NO_CAUSE_LABEL)} END END"
    )


# Weekday names and weekend days for a feed that numbers weekdays from Monday (1 = Monday).
MONDAY_FIRST_NAMES: tuple[str, ...] = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONDAY_FIRST_WEEKEND: tuple[int, ...] = (6, 7)


def day_name(dayofweek: Column | str = "dayofweek", week_start: str = "sunday") -> Column:
    """Weekday name from the feed's number.

    With ``week_start="sunday"`` (the curated fact's definition): 1 Sunday ...
    6 Friday, any other value or NULL Saturday.  With ``week_start="monday"``
    for feeds numbering from Monday: 1 Monday ... 7 Sunday, otherwise Saturday.
    """
    if week_start == "monday":
        return _lookup(_col(dayofweek), MONDAY_FIRST_NAMES, WEEKDAY_FALLBACK)
    return _lookup(_col(dayofweek), WEEKDAY_NAMES, WEEKDAY_FALLBACK)


def is_weekend(dayofweek: Column | str = "dayofweek", week_start: str = "sunday") -> Column:
    """True for the two weekend numbers (1 and 7 from Sunday, 6 and 7 from Monday); NULL is false."""
    days = MONDAY_FIRST_WEEKEND if week_start == "monday" else WEEKEND_DAYS
    return F.coalesce(_col(dayofweek).isin(*days), F.lit(False))


def month_name(month: Column | str = "month") -> Column:
    """1 January ... 11 November; any other value or NULL is December."""
    return _lookup(_col(month), MONTH_NAMES, MONTH_FALLBACK)


def dep_hour(scheduled_dep_time: Column | str = "scheduled_dep_time") -> Column:
    """Hour of the scheduled hhmm departure, rounded down; 2400 gives 24."""
    return F.floor(_col(scheduled_dep_time) / F.lit(100)).try_cast("int")


def route(origin: Column | str = "origin", dest: Column | str = "dest") -> Column:
    """Directional ``ORG-DST`` label; NULL when either end is NULL."""
    return F.concat(_col(origin), F.lit("-"), _col(dest))


def total_delay_minutes(causes: Sequence[str] | None = None) -> Column:
    """Sum of the five cause columns (already zero-filled); may differ from arr_delay."""
    cols = [F.col(c) for c, _ in CAUSES] if causes is None else [F.col(c) for c in causes]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def date_key(flight_date: Column | str = "flight_date") -> Column:
    """The date as the integer yyyyMMdd; NULL for a NULL date."""
    d = _col(flight_date)
    return F.year(d) * F.lit(10000) + F.month(d) * F.lit(100) + F.dayofmonth(d)


def week_of_year(flight_date: Column | str = "flight_date") -> Column:
    """ISO-8601 week number (2023-01-01 is in week 52)."""
    return F.weekofyear(_col(flight_date))


def city_name(city_state: Column | str) -> Column:
    """Text before the first ', ' of a ``City, ST`` label; the whole text when there is none."""
    return F.split_part(_col(city_state), F.lit(", "), F.lit(1))
