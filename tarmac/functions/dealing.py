"""Dealing out flights to tasks by month, so that months can be stored without another shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Flights per task on average.  A task gets up to four times as many and compares and sorts them in memory.
FLIGHTS_PER_TASK = 100_000
SLICE = "_slice"


def deal_out(df: DataFrame, months: Sequence[str], spread: Sequence[str], rows: int) -> DataFrame:
    """Shuffle ``df``, of about ``rows`` rows, by month and, within it, by a slice of the flights.

    ``months`` names the columns of the month and ``spread`` those by which its flights are spread over the
    slices, added as ``SLICE``.  Tasks and slices grow with the rows, from the session's shuffle partitions on,
    so a task's memory doesn't.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, ceil(rows / FLIGHTS_PER_TASK))
    sliced = df.withColumn(SLICE, F.pmod(F.hash(*spread), F.lit(ceil(tasks / 25))))
    # Without a number, Spark may merge small partitions.
    number = [tasks] if tasks > least else []
    return sliced.repartition(*number, *months, SLICE)
