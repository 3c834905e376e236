"""Incremental reload: rebuild only the (year, month) partitions that new raw files touch.

Deduplication compares whole curated rows, and ``year`` and ``month`` are
part of every row, so two rows of different months are never duplicates.
Curating the raw rows of a set of months therefore gives exactly the
partitions a full rebuild would give for those months, and replacing only
those partitions keeps the stored table equal to a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parse import parse_integer
from tarmac.operators import cleanse
from tarmac.operators.dimensions import broadcast_if_small
from tarmac.sources import versions
from tarmac.workspace import shared_dir


def _ts(value: str | dt.datetime) -> Column:
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    return F.to_timestamp(F.lit(value))


def delivered_until(raw: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Raw rows delivered at or before ``cutoff``."""
    return raw.where(F.col("delivered_at") <= _ts(cutoff))


def delivered_after(raw: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Raw rows delivered after ``cutoff``."""
    return raw.where(F.col("delivered_at") > _ts(cutoff))


def _raw_month(raw: DataFrame) -> DataFrame:
    return raw.withColumns({"_y": parse_integer("year"), "_m": parse_integer("month")})


def touched_months(new_raw: DataFrame) -> DataFrame:
    """Distinct (year, month) values, cast as the curation casts them, that new rows carry."""
    return _raw_month(new_raw).select("_y", "_m").distinct()


def rows_of_months(raw: DataFrame, months: DataFrame) -> DataFrame:
    """Raw rows whose cast (year, month) is among ``months`` (NULL matches NULL).

    ``months`` has at most one row per calendar month, so it is broadcast after
    a size check and the semi join never shuffles the raw rows.
    """
    keyed = _raw_month(raw)
    m = broadcast_if_small(months.select(F.col("_y").alias("_ty"), F.col("_m").alias("_tm")))
    cond = keyed["_y"].eqNullSafe(m["_ty"]) & keyed["_m"].eqNullSafe(m["_tm"])
    return keyed.join(m, cond, "left_semi").drop("_y", "_m")


def initial_load(raw: DataFrame, path: str) -> None:
    """Run 1: curate ``raw`` and store it as the first version at ``path``."""
    versions.replace_months(cleanse.curate(raw), path)


def reload_touched_months(all_raw: DataFrame, new_raw: DataFrame, path: str) -> None:
    """Run 2: replace exactly the months new rows touch with a curation of all their rows.

    Other months are left untouched.  Until the new version is complete, readers get the old one;
    a rerun, or a restart after a stop, ends with the same table.
    """
    shared_dir(new_raw.sparkSession)
    months = touched_months(new_raw).checkpoint()
    versions.replace_months(cleanse.curate(rows_of_months(all_raw, months)), path)


def incremental_reload(raw: DataFrame, cutoff: str | dt.datetime, path: str) -> None:
    """Run 1 with rows delivered up to ``cutoff``, then run 2 with the rest."""
    initial_load(delivered_until(raw, cutoff), path)
    reload_touched_months(raw, delivered_after(raw, cutoff), path)
