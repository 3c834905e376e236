"""One-year exploratory analyses of the curated fact.

Each takes the curated fact and a year.  The year filter is on the ``year``
partition column, so over stored curated data Spark reads only that year's
folders, and only the columns each query names.  Every aggregate has a small,
calendar- or carrier-bounded number of groups, and Spark combines partial
aggregates before the shuffle, so a dominant carrier or route costs nothing
extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.ratios import exact_ratio
from tarmac.schema import DEFAULT_YEAR


def filter_year(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows of one year; NULL years never match."""
    return fact.where(F.col("year") == F.lit(int(year)))


def filter_delayed(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows of one year that arrived late (``arr_delay_minutes > 0``)."""
    return filter_year(fact, year).where(F.col("arr_delay_minutes") > F.lit(0))


def carrier_on_time(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Flights, on-time flights and on-time share (1 decimal) per carrier, best first."""
    return (
        filter_year(fact, year)
        .groupBy("carrier_code")
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            F.count_if(F.col("is_on_time")).alias("on_time"),
        )
        .withColumn("on_time_pct", exact_ratio(F.col("on_time"), F.col("total_flights"), 1, 100))
        .orderBy(F.desc("on_time_pct"), F.asc_nulls_last("carrier_code"))
    )


def delay_category_distribution(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Flights and share of the year (1 decimal) per delay category, largest first."""
    counts = filter_year(fact, year).groupBy("delay_category").agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy())
    return (
        counts.withColumn("pct", exact_ratio(F.col("flights"), total, 1, 100))
        .orderBy(F.desc("flights"), F.asc_nulls_last("delay_category"))
    )


def delay_cause_breakdown(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Late flights of the year per primary cause, with their mean arrival delay (1 decimal)."""
    return (
        filter_delayed(fact, year)
        .groupBy("primary_delay_cause")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum("arr_delay_minutes").alias("_minutes"),
        )
        .withColumn("avg_delay_min", exact_ratio(F.col("_minutes"), F.col("flights"), 1))
        .drop("_minutes")
        .orderBy(F.desc("flights"), F.asc_nulls_last("primary_delay_cause"))
    )


def busiest_routes(fact: DataFrame, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The ``k`` busiest directional (origin, dest) pairs of the year; ties by origin, dest."""
    return (
        filter_year(fact, year)
        .groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("flights"))
        .orderBy(F.desc("flights"), F.asc_nulls_last("origin"), F.asc_nulls_last("dest"))
        .limit(k)
    )


def carrier_avg_delay(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Mean ``arr_delay_minutes`` per carrier in the year, unrounded and unordered."""
    return (
        filter_year(fact, year)
        .groupBy("carrier_code")
        .agg(F.avg("arr_delay_minutes").alias("avg_delay"))
    )
