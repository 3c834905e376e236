"""Datasets behind the dashboards' visuals, over all years of the warehouse fact.

All measures come from counts and sums taken in one aggregation pass, then
turned into exact rounded ratios on the aggregated rows.  Windows, pivots and
unpivots run only on those aggregated rows (at most one row per route, month,
weekday-hour or carrier-cause), never on the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.derive import day_name
from tarmac.functions.ratios import exact_ratio, ratio_key
from tarmac.operators.dimensions import with_carrier_name
from tarmac.operators.kpis import cancellations, flights, mean, on_time_flights, pct
from tarmac.schema import CAUSES

HOURS = tuple(range(25))  # scheduled departure hours 0..24 (2400 is hour 24)


def _punctuality(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        flights().alias("total_flights"),
        on_time_flights().alias("_on_time"),
        F.sum("arr_delay_minutes").alias("_arr"),
        cancellations().alias("_cancelled"),
    )


def kpi_summary(wfact: DataFrame) -> DataFrame:
    """Total flights, on-time %, average arrival delay and cancellation rate, as one row."""
    return _punctuality(wfact).select(
        "total_flights",
        pct("_on_time").alias("on_time_pct"),
        mean("_arr").alias("avg_arr_delay"),
        pct("_cancelled").alias("cancellation_rate"),
    )


def monthly_on_time_yoy(wfact: DataFrame) -> DataFrame:
    """On-time % per (year, month) beside the same month a year earlier, and the change.

    The previous year is the month's row exactly one year before, found by a window over the monthly
    aggregate, so a missing year gives NULL instead of reaching further back.
    """
    year_before = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    m = (
        _punctuality(wfact.where(F.col("year").isNotNull() & F.col("month").isNotNull()), "year", "month")
        .select(
            "year",
            "month",
            F.col("_on_time").cast("decimal(19,0)").alias("a"),
            F.col("total_flights").cast("decimal(19,0)").alias("b"),
        )
        .withColumns({"c": F.first("a").over(year_before), "d": F.first("b").over(year_before)})
    )
    # change = 100 * (a/b - c/d) = 100 * (a*d - c*b) / (b*d), exact.
    diff = F.col("a") * F.col("d") - F.col("c") * F.col("b")
    return m.select(
        "year",
        "month",
        exact_ratio(F.col("a"), F.col("b"), 2, 100).alias("on_time_pct"),
        exact_ratio(F.col("c"), F.col("d"), 2, 100).alias("prev_year_pct"),
        exact_ratio(diff, F.col("b") * F.col("d"), 2, 100).alias("change"),
    )


def carrier_ranking(wfact: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Named carriers ranked by exact on-time ratio; equal ratios share a rank (1, 1, 3)."""
    agg = _punctuality(wfact, "carrier_code")
    named = with_carrier_name(agg, dim_carrier).where(F.col("carrier_name").isNotNull())
    w = Window.orderBy(F.desc("_ratio"))
    return (
        named.withColumn("_ratio", ratio_key(F.col("_on_time"), F.col("total_flights")))
        .select(
            "carrier_code",
            "carrier_name",
            "total_flights",
            pct("_on_time").alias("on_time_pct"),
            F.rank().over(w).cast("int").alias("rank"),
        )
    )


def weekday_pattern(wfact: DataFrame, week_start: str = "sunday") -> DataFrame:
    """Flights, average arrival delay and on-time % per (dayofweek, day_name).

    ``week_start`` is the day that dayofweek 1 stands for; it changes the names alone.
    """
    named = wfact.withColumn("day_name", day_name("dayofweek", week_start))
    return _punctuality(named, "dayofweek", "day_name").select(
        "dayofweek",
        "day_name",
        "total_flights",
        mean("_arr").alias("avg_arr_delay"),
        pct("_on_time").alias("on_time_pct"),
    )


def _cause_sums(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c, _ in CAUSES])


def cause_minutes_by_carrier(wfact: DataFrame) -> DataFrame:
    """Minutes and share (2 decimals) of each of the five causes, per carrier."""
    sums = _cause_sums(wfact, "carrier_code")
    total = sum((F.col(c) for c, _ in CAUSES[1:]), F.col(CAUSES[0][0]))
    entries = [
        F.struct(
            F.lit(label).alias("cause"),
            F.col(c).alias("minutes"),
            F.when(total != F.lit(0), exact_ratio(F.col(c), total, 2, 100)).alias("share_pct"),
        )
        for c, label in CAUSES
    ]
    return sums.select("carrier_code", F.explode(F.array(*entries)).alias("_e")).select(
        "carrier_code", "_e.cause", "_e.minutes", "_e.share_pct"
    )


def primary_cause_distribution(wfact: DataFrame) -> DataFrame:
    """Late flights (arr_delay_minutes > 0) per primary cause, with their share (2 decimals)."""
    counts = (
        wfact.where(F.col("arr_delay_minutes") > F.lit(0))
        .groupBy("primary_delay_cause")
        .agg(flights().alias("flights"))
    )
    total = F.sum("flights").over(Window.partitionBy())
    return counts.select("primary_delay_cause", "flights", exact_ratio(F.col("flights"), total, 2, 100).alias("pct"))


def severity_distribution(wfact: DataFrame) -> DataFrame:
    """Flights per delay category, with their share of all flights (1 decimal)."""
    counts = wfact.groupBy("delay_category").agg(flights().alias("flights"))
    total = F.sum("flights").over(Window.partitionBy())
    return counts.select("delay_category", "flights", exact_ratio(F.col("flights"), total, 1, 100).alias("pct"))


def monthly_cause_trend(wfact: DataFrame) -> DataFrame:
    """Minutes per (year, month) and cause, all five causes for every month present."""
    sums = _cause_sums(wfact, "year", "month")
    entries = [F.struct(F.lit(label).alias("cause"), F.col(c).alias("minutes")) for c, label in CAUSES]
    return sums.select("year", "month", F.explode(F.array(*entries)).alias("_e")).select(
        "year", "month", "_e.cause", "_e.minutes"
    )


def route_summary(wfact: DataFrame) -> DataFrame:
    """Per route over all years: traffic, delay, distance, punctuality, cancellations, minutes."""
    agg = wfact.groupBy("route").agg(
        flights().alias("total_flights"),
        F.sum("arr_delay_minutes").alias("_arr"),
        F.sum("distance").alias("_dist"),
        F.count("distance").alias("_dist_n"),
        on_time_flights().alias("on_time_flights"),
        cancellations().alias("cancellations"),
        F.sum("total_delay_minutes").alias("total_delay_minutes"),
    )
    return agg.select(
        "route",
        "total_flights",
        mean("_arr").alias("avg_arr_delay"),
        exact_ratio(F.col("_dist"), F.col("_dist_n"), 0).alias("avg_distance"),
        "on_time_flights",
        pct("on_time_flights").alias("on_time_pct"),
        "cancellations",
        "total_delay_minutes",
    )


def weekday_hour_heatmap(wfact: DataFrame) -> DataFrame:
    """Weekday x scheduled hour matrix (h0..h24) of mean arrival delay, 2 decimals.

    The cells are aggregated first (sum and count per weekday and hour), then
    pivoted with a fixed list of hours, so the pivot sees at most 8 x 25 rows.
    """
    cells = (
        wfact.where(F.col("dep_hour").isNotNull())
        .groupBy("dayofweek", "dep_hour")
        .agg(flights().alias("_n"), F.sum("arr_delay_minutes").alias("_arr"))
        .withColumn("_avg", exact_ratio(F.col("_arr"), F.col("_n"), 2))
    )
    wide = cells.groupBy("dayofweek").pivot("dep_hour", list(HOURS)).agg(F.first("_avg"))
    return wide.select("dayofweek", *[F.col(str(h)).alias(f"h{h}") for h in HOURS])


def top_routes(wfact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest routes (non-NULL), ties by route ascending."""
    return (
        wfact.where(F.col("route").isNotNull())
        .groupBy("route")
        .agg(flights().alias("flights"))
        .orderBy(F.desc("flights"), F.asc("route"))
        .limit(k)
    )


def on_time_by_state(wfact: DataFrame) -> DataFrame:
    """On-time % per departure state (text exact; NULL is a group)."""
    return _punctuality(wfact, "origin_state").select(
        "origin_state", "total_flights", pct("_on_time").alias("on_time_pct")
    )


def yearly_seasonal_trend(wfact: DataFrame) -> DataFrame:
    """On-time % per year and per calendar month in one result (two grouping sets)."""
    agg = wfact.groupingSets([["year"], ["month"]], "year", "month").agg(
        flights().alias("total_flights"),
        on_time_flights().alias("_on_time"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id is 1 when only year is grouped (month rolled up), 2 when only month is.
    return agg.select(
        F.when(F.col("_gid") == 1, F.lit("year")).otherwise(F.lit("month")).alias("grouping"),
        F.when(F.col("_gid") == 1, F.col("year")).otherwise(F.col("month")).cast("int").alias("period"),
        "total_flights",
        pct("_on_time").alias("on_time_pct"),
    )


def daypart(dep_hour: Column) -> Column:
    """'morning' before 12, 'afternoon' from 12 to before 17, 'evening' from 17 (24 included)."""
    return (
        F.when(dep_hour < 12, F.lit("morning"))
        .when(dep_hour < 17, F.lit("afternoon"))
        .when(dep_hour >= 17, F.lit("evening"))
    )


def daypart_delay(wfact: DataFrame) -> DataFrame:
    """Flights, average arrival delay and on-time % for morning, afternoon and evening departures."""
    return _punctuality(
        wfact.where(F.col("dep_hour").isNotNull()), daypart(F.col("dep_hour")).alias("daypart")
    ).select(
        "daypart",
        "total_flights",
        mean("_arr").alias("avg_arr_delay"),
        pct("_on_time").alias("on_time_pct"),
    )


def route_volume_vs_delay(wfact: DataFrame, buckets: int = 4) -> DataFrame:
    """Average arrival delay per quartile of route traffic (quartile 1 = least busy).

    Routes are ordered by flights, then route, and cut by ``ntile`` into groups
    whose sizes differ by at most one, larger groups first.  The window runs over
    the per-route aggregate (one row per route), not over flights.
    """
    per_route = (
        wfact.where(F.col("route").isNotNull())
        .groupBy("route")
        .agg(flights().alias("_flights"), F.sum("arr_delay_minutes").alias("_arr"))
    )
    w = Window.orderBy(F.asc("_flights"), F.asc("route"))
    q = per_route.withColumn("quartile", F.ntile(buckets).over(w).cast("int"))
    return q.groupBy("quartile").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("_flights").cast("bigint").alias("flights"),
        F.sum("_arr").alias("_arr"),
    ).select("quartile", "routes", "flights", exact_ratio(F.col("_arr"), F.col("flights"), 2).alias("avg_arr_delay"))


def carrier_year_scorecard(wfact: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Per (carrier, year): flights, on-time %, cancellation rate, average delay, top cause.

    The top cause is the cause with the largest summed minutes, ties to the
    earliest in the cause order; NULL when every sum is 0.
    """
    agg = wfact.groupBy("carrier_code", "year").agg(
        flights().alias("total_flights"),
        on_time_flights().alias("_on_time"),
        cancellations().alias("_cancelled"),
        F.sum("arr_delay_minutes").alias("_arr"),
        *[F.sum(c).alias(c) for c, _ in CAUSES],
    )
    top = F.greatest(*[F.col(c) for c, _ in CAUSES])
    pick = None
    for c, label in CAUSES:
        cond = (F.col(c) == top) & (top > F.lit(0))
        pick = F.when(cond, F.lit(label)) if pick is None else pick.when(cond, F.lit(label))
    named = with_carrier_name(agg, dim_carrier)
    return named.select(
        "carrier_code",
        "year",
        "carrier_name",
        "total_flights",
        pct("_on_time").alias("on_time_pct"),
        pct("_cancelled").alias("cancellation_rate"),
        mean("_arr").alias("avg_arr_delay"),
        pick.alias("top_cause"),
    )


def cancellation_reasons(wfact: DataFrame) -> DataFrame:
    """Cancelled flights per (carrier, year, cancellation code), with their share of the carrier-year.

    ``share_pct`` is 100 x cancellations with that code / all flights of the
    carrier in that year, 2 decimals.  The carrier-year totals are window sums over
    the per-code aggregate, so the fact is scanned and shuffled once.
    """
    per_code = wfact.groupBy("carrier_code", "year", "cancellation_code").agg(
        flights().alias("_flights"), cancellations().alias("cancellations")
    )
    total = F.sum("_flights").over(Window.partitionBy("carrier_code", "year"))
    return per_code.withColumn("_total", total).where(F.col("cancellations") > 0).select(
        "carrier_code", "year", "cancellation_code", "cancellations",
        exact_ratio(F.col("cancellations"), F.col("_total"), 2, 100).alias("share_pct"),
    )


def diversion_rate_by_route(wfact: DataFrame) -> DataFrame:
    """Diverted flights and the diversion rate (%, 2 decimals) per route and year."""
    agg = wfact.groupBy("route", "year").agg(
        flights().alias("total_flights"), F.count_if(F.col("is_diverted")).alias("diverted")
    )
    return agg.select("route", "year", "total_flights", "diverted", pct("diverted").alias("diversion_rate"))


def origin_hour_departure_delay(wfact: DataFrame) -> DataFrame:
    """Flights and mean departure delay (2 decimals) per origin airport and scheduled hour.

    Shows congestion at hubs by time of day.  A hub with a large share of all
    departures is no hot spot here: the partial aggregate combines its rows
    on every map task before the shuffle.
    """
    agg = wfact.groupBy("origin", "dep_hour").agg(
        flights().alias("total_flights"), F.sum("dep_delay_minutes").alias("_dep")
    )
    return agg.select("origin", "dep_hour", "total_flights", mean("_dep").alias("avg_dep_delay"))
