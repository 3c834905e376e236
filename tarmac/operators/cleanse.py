"""Curation of raw flight rows: select, cast, fill, enrich, drop and deduplicate.

Each step is a ``DataFrame -> DataFrame`` function so callers can stop at any
stage (the stage functions are also queries on their own).  All steps are narrow
projections except the deduplication, the only one that shuffles rows.  ``curate``
deduplicates before it derives columns: they follow from the others, so the same
rows are left, and a third less is shuffled and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tarmac.functions import derive
from tarmac.functions.dealing import SLICE, deal_out
from tarmac.functions.parse import parse_date, parse_integer, parse_number
from tarmac.schema import (
    CURATED_COLUMNS,
    PARTITION_COLUMNS,
    RAW_COLUMNS,
    RENAMES,
    STAGING_COLUMNS,
    STATUS_FILLED,
    TYPED_COLUMNS,
    ZERO_FILLED,
    quote_name,
)


def select_flight_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the 35 raw columns (already normalized) and give them their curated names.

    ``keep`` names further columns to carry through the curation stages unchanged.
    """
    renamed = [f"{quote_name(c)} AS {quote_name(RENAMES.get(c, c))}" for c in RAW_COLUMNS]
    return raw.selectExpr(*renamed, *[quote_name(k) for k in keep])


def cast_types(selected: DataFrame) -> DataFrame:
    """Cast the renamed columns to their types and parse ``flight_date``.

    Numbers accept surrounding blanks; other text becomes NULL; integers take
    the number truncated toward zero; out-of-range values become NULL.  The
    date is parsed from ``yyyy-MM-dd`` text only; ``flightdate`` stays text.
    """
    cols = []
    for name, type_name in TYPED_COLUMNS:
        if type_name in ("int", "bigint"):
            cols.append(parse_integer(name, type_name).alias(name))
        elif type_name == "double":
            cols.append(parse_number(name).alias(name))
        else:
            cols.append(F.col(name))
    cols.append(parse_date("flightdate").alias("flight_date"))
    typed_names = {n for n, _ in TYPED_COLUMNS}
    extra = [c for c in selected.columns if c not in typed_names]
    return selected.select(*cols, *extra)


def fill_nulls(typed: DataFrame) -> DataFrame:
    """NULL -> 0 in the five causes, both ``*_delay_minutes`` columns, ``cancelled`` and ``diverted``.

    The signed ``dep_delay`` and ``arr_delay`` stay NULL.
    """
    return typed.fillna(0.0, subset=list(ZERO_FILLED)).fillna(0.0, subset=list(STATUS_FILLED))


def enrich(filled: DataFrame) -> DataFrame:
    """Add the 12 derived columns in one projection."""
    return filled.withColumns(
        {
            "is_on_time": derive.is_on_time("arr_delay"),
            "is_cancelled": derive.is_cancelled("cancelled"),
            "is_diverted": derive.is_diverted("diverted"),
            "delay_category": derive.delay_category("cancelled", "arr_delay"),
            "primary_delay_cause": derive.primary_delay_cause("cancelled", "arr_delay"),
            "day_name": derive.day_name("dayofweek"),
            "is_weekend": derive.is_weekend("dayofweek"),
            "dep_hour": derive.dep_hour("scheduled_dep_time"),
            "route": derive.route("origin", "dest"),
            "total_delay_minutes": derive.total_delay_minutes(),
            "date_key": derive.date_key("flight_date"),
            "month_name": derive.month_name("month"),
        }
    )


def drop_staging_columns(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop ``flightdate``, ``cancelled`` and ``diverted`` and fix the curated column order."""
    return enriched.drop(*STAGING_COLUMNS).select(*CURATED_COLUMNS, *keep)


# By these a month's flights are spread over tasks; equal rows agree in them.
SPREAD_COLUMNS = ("dayofmonth", "carrier_code", "origin", "dest", "scheduled_dep_time")


def deduplicate(df: DataFrame, rows: int = 0) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equals NULL).

    Rows are dealt out by month and, within it, by a slice of the flights.  A dataset partitioned by
    month can so be written from the same tasks, in few files, without another shuffle.  ``rows`` is about
    how many there are, if known; the tasks grow in number with them, not in size.
    """
    return deal_out(df, PARTITION_COLUMNS, SPREAD_COLUMNS, rows).dropDuplicates().drop(SLICE)


def comparable(filled: DataFrame) -> DataFrame:
    """Filled rows reduced to what curated rows follow from: equal ones give equal curated rows, others don't.

    Of the status indicators it only counts whether they are 1, and of the date text what date it gives.
    """
    status = {c: F.col(c).eqNullSafe(F.lit(1.0)).cast("double") for c in STATUS_FILLED}
    return filled.drop("flightdate").withColumns(status)


def prepare(raw: DataFrame) -> DataFrame:
    """Raw strings -> typed, filled rows (one per raw row), ready for enrichment."""
    return fill_nulls(cast_types(select_flight_columns(raw)))


def curate(raw: DataFrame) -> DataFrame:
    """The whole transform: select, cast, fill, deduplicate, enrich, drop.  Counts the raw rows first."""
    return drop_staging_columns(enrich(deduplicate(comparable(prepare(raw)), raw.count())))


def curate_observed(raw: DataFrame, rows: int | None = None) -> tuple[DataFrame, dict[str, Observation]]:
    """``curate`` with audit metrics attached, collected by the first action on the result.

    Returns the curated DataFrame and named observations: ``raw`` (row count),
    ``fill`` and ``filled`` (carrier_delay NULLs before and after filling, rows before
    deduplication) and ``dedup`` (rows after it).  Observations ride along the one job that
    writes the data, so the audit costs no extra pass.  Only the number of tasks needs a count before;
    ``rows`` is about that number, if known.
    """
    obs = {name: Observation(name) for name in ("raw", "fill", "filled", "dedup")}
    raw_o = raw.observe(obs["raw"], F.count(F.lit(1)).alias("raw_rows"))
    typed = cast_types(select_flight_columns(raw_o))
    typed_o = typed.observe(
        obs["fill"], F.count_if(F.col("carrier_delay").isNull()).alias("null_before")
    )
    filled_o = fill_nulls(typed_o).observe(
        obs["filled"],
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("carrier_delay").isNull()).alias("null_after"),
    )
    distinct = deduplicate(comparable(filled_o), raw.count() if rows is None else rows)
    distinct = distinct.observe(obs["dedup"], F.count(F.lit(1)).alias("rows_after"))
    return drop_staging_columns(enrich(distinct)), obs


def with_flight_date_calendar(fact: DataFrame) -> DataFrame:
    """The warehouse view of the fact: ``year`` and ``month`` taken from ``flight_date``."""
    return fact.withColumns(
        {
            "year": F.year("flight_date"),
            "month": F.month("flight_date"),
        }
    )
