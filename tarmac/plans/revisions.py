"""The current line of each flight, kept up to date as revised files are delivered.

Two stored tables, both partitioned by the month a line belongs to: ``lines`` holds every distinct
line once, ``current`` one row per flight.  A merge appends the lines that are not stored yet and
rebuilds ``current`` for the delivery's months only, from ``lines``.  So merging a file again changes
nothing, and a merge that was stopped is completed by running it again.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.functions.dealing import SLICE, deal_out
from tarmac.functions.row_key import ROW_KEY, with_row_key
from tarmac.operators.dimensions import broadcast_if_small
from tarmac.sources.raw import normalize_column_names
from tarmac.workspace import session_setting, small_tasks

FLIGHT_KEY = (
    "year", "month", "dayofmonth", "reporting_airline", "flight_number_reporting_airline", "origin", "dest",
)
#: What is kept of the current line; among lines delivered at the same time the greatest values win.
LINE_VALUES = ("delivered_at", "tail_number", "depdelay", "arrdelay", "cancelled", "cancellationcode", "diverted")
FEED_MONTH = "feed_month"


def current_lines(lines: DataFrame, rows: int) -> DataFrame:
    """One row per flight from distinct ``lines``, about ``rows``: its key, number of lines and latest line.

    A line with a NULL in its key can't be matched and is a flight of its own.
    """
    complete = F.lit(True)
    for c in FLIGHT_KEY:
        complete = complete & F.col(c).isNotNull()
    matched = (
        deal_out(lines.where(complete), [FEED_MONTH], FLIGHT_KEY, rows)
        .groupBy(FEED_MONTH, SLICE, *FLIGHT_KEY)
        .agg(F.count("*").alias("versions"), F.max(F.struct(*LINE_VALUES)).alias("line"))
        .select(FEED_MONTH, *FLIGHT_KEY, "versions", "line.*")
    )
    single = lines.where(~complete).select(FEED_MONTH, *FLIGHT_KEY, F.lit(1).cast("bigint").alias("versions"), *LINE_VALUES)
    return matched.unionByName(single)


def dealt_alike(spark: SparkSession) -> AbstractContextManager[None]:
    """Join tables that are dealt out by some of the join's columns as they are, without another shuffle."""
    return session_setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def new_lines(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct lines of ``fresh`` that aren't ``stored``.

    Whole lines are shuffled once, as they are written; of stored ones only fingerprints.
    """
    rows, columns = max(fresh.count(), stored.count()), fresh.columns
    keys = [FEED_MONTH, SLICE, *ROW_KEY]
    distinct = deal_out(fresh, [FEED_MONTH], FLIGHT_KEY, rows).dropDuplicates()
    held = deal_out(with_row_key(stored, columns), [FEED_MONTH], FLIGHT_KEY, rows).select(*keys)
    return with_row_key(distinct, columns).join(held, keys, "left_anti").select(*columns)


def merge_delivery(spark: SparkSession, delivery: DataFrame, location: str) -> DataFrame:
    """Merge raw flight lines into the tables under ``location`` and return the flights' current lines."""
    month = F.concat_ws("-", F.coalesce("year", F.lit("")), F.coalesce("month", F.lit("")))
    fresh = normalize_column_names(delivery).withColumn(FEED_MONTH, month)
    lines_path, current_path = f"{location}/lines", f"{location}/current"
    fresh.limit(0).write.mode("ignore").partitionBy(FEED_MONTH).parquet(lines_path)
    lines = spark.read.schema(fresh.schema).parquet(lines_path)
    months = broadcast_if_small(fresh.select(FEED_MONTH).distinct())
    with small_tasks(spark), dealt_alike(spark):
        new_lines(fresh, lines.join(months, FEED_MONTH, "left_semi")).write.mode("append").partitionBy(FEED_MONTH).parquet(lines_path)
        lines = spark.read.schema(fresh.schema).parquet(lines_path)
        current = current_lines(lines.join(months, FEED_MONTH, "left_semi"), lines.count())
        (
            current.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(FEED_MONTH)
            .parquet(current_path)
        )
    held = [f for f in current.schema if f.name != FEED_MONTH]
    stored = spark.read.schema(type(current.schema)(held).add(FEED_MONTH, StringType())).parquet(current_path)
    return stored.drop(FEED_MONTH)
