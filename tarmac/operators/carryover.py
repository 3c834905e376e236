"""Delay carried from one flight of an aircraft to its next on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.ratios import exact_ratio

LATE_MINUTES = 15


def delay_carryover(typed: DataFrame) -> DataFrame:
    """Per carrier: flights with an earlier flight of the same aircraft that day, split by its lateness.

    ``typed`` has the cast columns and ``tail_number``.  Cancelled flights and rows without an
    aircraft, a date, a scheduled time or a delay are left out; rows of the same aircraft, date and
    scheduled time are one flight with its largest delays.  An aircraft's day is a small group, so no
    carrier or airport gathers in one task.
    """
    needed = ["tail_number", "flight_date", "scheduled_dep_time", "dep_delay", "arr_delay"]
    flown = typed.where(~F.col("cancelled").eqNullSafe(1)).dropna(subset=needed)
    legs = flown.groupBy("tail_number", "flight_date", "scheduled_dep_time").agg(
        (F.max("dep_delay") > LATE_MINUTES).alias("left_late"),
        (F.max("arr_delay") > LATE_MINUTES).alias("came_late"),
        F.min("carrier_code").alias("carrier_code"),
    )
    day = Window.partitionBy("tail_number", "flight_date").orderBy("scheduled_dep_time")
    linked = legs.withColumn("after_late", F.lag("came_late").over(day)).where(F.col("after_late").isNotNull())
    counts = linked.groupBy("carrier_code").agg(
        F.count("*").alias("linked_legs"),
        F.count_if("after_late").alias("after_late"),
        F.count_if(F.col("after_late") & F.col("left_late")).alias("late_after_late"),
        F.count_if(~F.col("after_late") & F.col("left_late")).alias("late_after_on_time"),
    )
    return counts.withColumn("carryover_pct", exact_ratio(F.col("late_after_late"), F.col("after_late"), 2, 100))
