"""Planning with past flights: connections that break, and minutes a route needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.ratios import exact_ratio

#: Minutes between two flights that make a connection, and what a passenger needs to change.
CONNECTION_MINUTES = (30, 180)
TRANSFER_MINUTES = 30
BLOCK = 60


def minute_of_day(hhmm: str) -> Column:
    """Minutes since midnight of a clock time ``hhmm``; 2400 is the end of the day."""
    return (F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100).cast("bigint")


def missed_connections(fact: DataFrame) -> DataFrame:
    """Planned connections per airport and carrier, and how many of them delays and cancellations broke.

    Flights that meet at an airport on a day are first counted by their minutes, so that a busy hub joins
    minutes instead of flights; arrivals then meet departures of the hours in question only.
    """
    needed = ["carrier_code", "origin", "dest", "flight_date", "scheduled_dep_time", "scheduled_arr_time"]
    on_clock = F.col("scheduled_dep_time").between(0, 2400) & F.col("scheduled_arr_time").between(0, 2400)
    flights = fact.dropna(subset=needed).where(on_clock)
    departs, arrives = minute_of_day("scheduled_dep_time"), minute_of_day("scheduled_arr_time")
    low, high = CONNECTION_MINUTES

    landed = F.when(~F.col("is_cancelled") & ~F.col("is_diverted"), arrives + F.col("arr_delay"))
    arrivals = (
        flights.where(arrives >= departs)
        .groupBy("carrier_code", "flight_date", F.col("dest").alias("airport_code"), F.col("origin").alias("came_from"), arrives.alias("arrives"), landed.alias("landed"))
        .agg(F.count(F.lit(1)).alias("arriving"))
        .withColumn("block", F.explode(F.sequence(F.floor((F.col("arrives") + low) / BLOCK), F.floor((F.col("arrives") + high) / BLOCK))))
    )
    left = F.when(~F.col("is_cancelled"), departs + F.col("dep_delay"))
    departures = (
        flights.groupBy("carrier_code", "flight_date", F.col("origin").alias("airport_code"), F.col("dest").alias("goes_to"), departs.alias("departs"), left.alias("left"))
        .agg(F.count(F.lit(1)).alias("departing"))
        .withColumn("block", F.floor(F.col("departs") / BLOCK))
    )
    planned = (F.col("departs") - F.col("arrives")).between(low, high) & (F.col("goes_to") != F.col("came_from"))
    pairs = arrivals.join(departures, ["carrier_code", "flight_date", "airport_code", "block"]).where(planned)
    number = F.col("arriving") * F.col("departing")
    made = F.coalesce(F.col("left") - F.col("landed") >= TRANSFER_MINUTES, F.lit(False))
    counts = pairs.groupBy("airport_code", "carrier_code").agg(
        F.sum(number).alias("connections"), F.sum(F.when(made, 0).otherwise(number)).alias("missed")
    )
    return counts.withColumn("missed_pct", exact_ratio(F.col("missed"), F.col("connections"), 2, 100))


def block_time_plan(fact: DataFrame, percent: int = 80) -> DataFrame:
    """Minutes to schedule per route and carrier so that ``percent`` of the flights keep their planned duration.

    A percentile is the least value that at least so many percent of the flights don't exceed. Flights are first
    counted by their minutes, so a busy route is a short list of minutes.
    """
    keys = ["origin", "dest", "carrier_code"]
    planned, flown = F.col("scheduled_elapsed_time"), F.col("actual_elapsed_time")
    flights = fact.where(~F.col("is_cancelled") & ~F.col("is_diverted")).dropna(subset=["scheduled_elapsed_time", "actual_elapsed_time"])
    sides = F.array(*(F.struct(F.lit(k).alias("kind"), c.alias("minutes")) for k, c in (("planned", planned), ("flown", flown))))
    per_minute = (
        flights.select(*keys, (flown <= planned).alias("kept"), F.explode(sides).alias("side"))
        .groupBy(*keys, "side.kind", "side.minutes")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if("kept").alias("kept"))
    )
    group = Window.partitionBy(*keys, "kind")
    upto = F.sum("flights").over(group.orderBy("minutes"))
    ranked = per_minute.withColumns({"upto": upto, "all": F.sum("flights").over(group)})

    def percentile(kind: str, share: int) -> Column:
        return F.min(F.when((F.col("kind") == kind) & (100 * F.col("upto") >= share * F.col("all")), F.col("minutes")))

    is_flown = F.col("kind") == "flown"
    plan = ranked.groupBy(*keys).agg(
        F.sum(F.when(is_flown, F.col("flights"))).alias("flights"),
        percentile("planned", 50).alias("scheduled_minutes"),
        percentile("flown", 50).alias("typical_minutes"),
        percentile("flown", percent).alias("needed_minutes"),
        F.sum(F.when(is_flown, F.col("kept"))).alias("kept"),
    )
    return plan.withColumn("kept_pct", exact_ratio(F.col("kept"), F.col("flights"), 2, 100)).drop("kept")
