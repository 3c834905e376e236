"""The four KPI tables behind the dashboards, from the warehouse fact.

Each is one grouped aggregation over the fact.  Averages and percentages are
computed from counts and sums in the same pass (``exact_ratio``), so the
tables are exact and each is a single shuffle of partial aggregates.  Carrier
names are joined onto the aggregated rows, not onto the fact: the name is a
function of the code (the lookup's codes are unique), so grouping by code and
naming afterwards gives the same groups with a join over a few thousand rows
instead of the whole fact.

Each table comes in two steps: sums per group, then the table's columns from the
sums.  Sums of new rows can be added to stored ones (``add_sums``), which brings
a table up to date without reading the rows it was built from.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.ratios import exact_ratio
from tarmac.operators.dimensions import with_carrier_name


def flights() -> Column:
    return F.count(F.lit(1))


def on_time_flights() -> Column:
    return F.count_if(F.col("is_on_time"))


def cancellations() -> Column:
    return F.count_if(F.col("is_cancelled"))


def pct(part: str, whole: str = "total_flights", decimals: int = 2) -> Column:
    return exact_ratio(F.col(part), F.col(whole), decimals, 100)


def mean(sum_col: str, count_col: str = "total_flights", decimals: int = 2) -> Column:
    return exact_ratio(F.col(sum_col), F.col(count_col), decimals)


DAILY_KEYS = (
    "flight_date", "year", "month", "month_name", "quarter", "day_name", "is_weekend", "carrier_code",
)


def daily_sums(wfact: DataFrame) -> DataFrame:
    return wfact.groupBy(*DAILY_KEYS).agg(
        flights().alias("total_flights"),
        on_time_flights().alias("on_time_flights"),
        F.sum("arr_delay_minutes").alias("_arr"),
        F.sum("dep_delay_minutes").alias("_dep"),
        cancellations().alias("cancellations"),
        F.sum("carrier_delay").alias("total_carrier_delay"),
        F.sum("weather_delay").alias("total_weather_delay"),
        F.sum("nas_delay").alias("total_nas_delay"),
        F.sum("security_delay").alias("total_security_delay"),
        F.sum("late_aircraft_delay").alias("total_late_aircraft_delay"),
    )


def daily_table(sums: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    named = with_carrier_name(sums, dim_carrier)
    return named.select(
        *DAILY_KEYS[:-1], "carrier_code", "carrier_name",
        "total_flights", "on_time_flights",
        pct("on_time_flights").alias("on_time_pct"),
        mean("_arr").alias("avg_arr_delay"),
        mean("_dep").alias("avg_dep_delay"),
        "cancellations",
        pct("cancellations").alias("cancellation_rate"),
        "total_carrier_delay", "total_weather_delay", "total_nas_delay",
        "total_security_delay", "total_late_aircraft_delay",
    )


def mv_daily_carrier_performance(wfact: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Flights, punctuality, delays, cancellations and cause minutes per day and carrier."""
    return daily_table(daily_sums(wfact), dim_carrier)


ROUTE_KEYS = ("route", "origin", "dest", "origin_city", "origin_state", "dest_city", "dest_state", "year")


def route_sums(wfact: DataFrame) -> DataFrame:
    return wfact.groupBy(*ROUTE_KEYS).agg(
        flights().alias("total_flights"),
        F.sum("arr_delay_minutes").alias("_arr"),
        F.sum("distance").alias("_dist"),
        F.count("distance").alias("_dist_n"),
        on_time_flights().alias("on_time_flights"),
        cancellations().alias("cancellations"),
        F.sum("total_delay_minutes").alias("total_delay_minutes"),
    )


def route_table(sums: DataFrame) -> DataFrame:
    return sums.select(
        *ROUTE_KEYS,
        "total_flights",
        mean("_arr").alias("avg_arr_delay"),
        exact_ratio(F.col("_dist"), F.col("_dist_n"), 0).alias("avg_distance"),
        "on_time_flights",
        pct("on_time_flights").alias("on_time_pct"),
        "cancellations",
        "total_delay_minutes",
    )


def mv_route_performance(wfact: DataFrame) -> DataFrame:
    """Traffic, delay, distance and punctuality per route text (city spellings split it) and year."""
    return route_table(route_sums(wfact))


CAUSE_KEYS = ("year", "month", "month_name", "carrier_code", "primary_delay_cause", "delay_category")


def cause_sums(wfact: DataFrame) -> DataFrame:
    return wfact.groupBy(*CAUSE_KEYS).agg(
        flights().alias("flight_count"),
        F.sum("arr_delay_minutes").alias("_arr"),
        F.sum("carrier_delay").alias("carrier_delay_total"),
        F.sum("weather_delay").alias("weather_delay_total"),
        F.sum("nas_delay").alias("nas_delay_total"),
        F.sum("security_delay").alias("security_delay_total"),
        F.sum("late_aircraft_delay").alias("late_aircraft_delay_total"),
    )


def cause_table(sums: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    named = with_carrier_name(sums, dim_carrier)
    return named.select(
        "year", "month", "month_name", "carrier_code", "carrier_name",
        "primary_delay_cause", "delay_category", "flight_count",
        mean("_arr", "flight_count").alias("avg_delay"),
        "carrier_delay_total", "weather_delay_total", "nas_delay_total",
        "security_delay_total", "late_aircraft_delay_total",
    )


def mv_monthly_delay_causes(wfact: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Flights and cause minutes per month, carrier, primary cause and severity band."""
    return cause_table(cause_sums(wfact), dim_carrier)


HEATMAP_KEYS = ("dayofweek", "day_name", "dep_hour", "year")


def heatmap_sums(wfact: DataFrame) -> DataFrame:
    return wfact.groupBy(*HEATMAP_KEYS).agg(
        flights().alias("total_flights"),
        F.sum("arr_delay_minutes").alias("_arr"),
        on_time_flights().alias("_on_time"),
    )


def heatmap_table(sums: DataFrame) -> DataFrame:
    return sums.select(
        *HEATMAP_KEYS,
        "total_flights",
        mean("_arr").alias("avg_delay"),
        pct("_on_time").alias("on_time_pct"),
    )


def mv_hourly_heatmap(wfact: DataFrame) -> DataFrame:
    """Flights, average delay and punctuality per weekday, scheduled departure hour and year."""
    return heatmap_table(heatmap_sums(wfact))


class KpiTable(NamedTuple):
    """How a KPI table is made: its groups, their number of flights, sums per group, columns from sums and carriers."""

    keys: tuple[str, ...]
    flights: str
    sums: Callable[[DataFrame], DataFrame]
    table: Callable[[DataFrame, DataFrame], DataFrame]


KPI_TABLES = {
    "mv_daily_carrier_performance": KpiTable(DAILY_KEYS, "total_flights", daily_sums, daily_table),
    "mv_route_performance": KpiTable(ROUTE_KEYS, "total_flights", route_sums, lambda sums, _: route_table(sums)),
    "mv_monthly_delay_causes": KpiTable(CAUSE_KEYS, "flight_count", cause_sums, cause_table),
    "mv_hourly_heatmap": KpiTable(HEATMAP_KEYS, "total_flights", heatmap_sums, lambda sums, _: heatmap_table(sums)),
}


def add_sums(stored: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Stored sums with those of further rows added, group by group; NULL is a group of its own."""
    together = stored.unionByName(new).groupBy(*keys)
    return together.agg(*(F.sum(c).alias(c) for c in stored.columns if c not in keys))


def kpi_reconciliation(tables: dict[str, tuple[DataFrame, str]], fact: DataFrame) -> DataFrame:
    """Per KPI table: the sum of its flight counts against the fact's row count.

    ``tables`` maps a table name to (rows, name of its flight-count column).
    """
    parts = [
        df.agg(F.sum(col).cast("bigint").alias("flights_sum")).select(F.lit(name).alias("table_name"), "flights_sum")
        for name, (df, col) in tables.items()
    ]
    sums = parts[0]
    for p in parts[1:]:
        sums = sums.unionByName(p)
    total = fact.agg(flights().alias("fact_rows"))
    # Both sides are single rows or a handful of rows; the join key is a constant.
    return (
        sums.withColumn("_k", F.lit(1))
        .join(total.withColumn("_k", F.lit(1)), "_k")
        .select(
            "table_name",
            F.coalesce("flights_sum", F.lit(0)).cast("bigint").alias("flights_sum"),
            "fact_rows",
            (F.coalesce("flights_sum", F.lit(0)) == F.col("fact_rows")).alias("matches"),
        )
    )
