"""Scan cost of the same query over raw CSV text and over curated Parquet.

The query is the per-carrier mean arrival delay of one year.  It runs once over
each format while Spark logs its events; what the scans opened and read is then
taken from that log, which Spark reads as a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleanse, explore
from tarmac.schema import DEFAULT_YEAR
from tarmac.sources import curated as lake
from tarmac.sources import raw as raw_source
from tarmac.workspace import new_location


@contextmanager
def logged_events(spark: SparkSession) -> Iterator[str]:
    """Log the session's events while the body runs; gives the new shared folder that holds the log afterwards.

    Sessions can log all their events (``spark.eventLog.enabled``), but only from their start on.  Parquet's
    reads in background threads are off meanwhile, since Spark doesn't count their bytes.
    """
    background, before = "parquet.hadoop.vectored.io.enabled", spark.conf.get("parquet.hadoop.vectored.io.enabled", None)
    jvm, context = spark.sparkContext._jvm, spark.sparkContext._jsc.sc()
    folder = jvm.org.apache.hadoop.fs.Path(new_location(spark, "events"))
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    folder.getFileSystem(hadoop).mkdirs(folder)
    settings = context.conf().clone().set("spark.eventLog.rolling.enabled", "false").set("spark.eventLog.compress", "false")
    log = jvm.org.apache.spark.scheduler.EventLoggingListener("scan", jvm.scala.Option.empty(), folder.toUri(), settings, hadoop)
    log.start()
    context.addSparkListener(log)
    spark.conf.set(background, "false")
    try:
        yield folder.toString()
    finally:
        spark.conf.unset(background) if before is None else spark.conf.set(background, before)
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(log)
        log.stop()


def scan_metrics(spark: SparkSession, log: str) -> DataFrame:
    """One row of what the scans in an event log did: ``files`` and ``file_bytes`` they opened, ``read_bytes`` they read."""
    events = spark.read.text(log).select("value", F.get_json_object("value", "$.Event").alias("event"))
    read = F.get_json_object("value", "$['Task Metrics']['Input Metrics']['Bytes Read']").cast("bigint")
    tasks = events.where("event = 'SparkListenerTaskEnd'").select(F.lit("read_bytes").alias("metric"), read.alias("amount"))

    # Plans name the counters of their scans; the counters' values are events of their own.
    counters = {"files": "number of files read", "file_bytes": "size of files read"}
    named = []
    for metric, label in counters.items():
        ids = F.regexp_extract_all("value", F.lit(f'"name":"{label}","accumulatorId":([0-9]+)'))
        named.append(events.select(F.lit(metric).alias("metric"), F.explode(ids.cast("array<bigint>")).alias("id")))
    named = named[0].union(named[1]).distinct()
    updates = F.from_json(F.get_json_object("value", "$.accumUpdates"), "array<array<bigint>>")
    values = events.where("event LIKE '%DriverAccumUpdates'").select(F.explode(updates).alias("update"))
    final = values.groupBy(F.col("update")[0].alias("id")).agg(F.max(F.col("update")[1]).alias("amount"))
    opened = named.join(final, "id").select("metric", "amount")

    def total(metric: str):
        return F.coalesce(F.sum(F.when(F.col("metric") == metric, F.col("amount"))), F.lit(0)).alias(metric)

    return tasks.union(opened).agg(*map(total, (*counters, "read_bytes")))


def scan_cost(spark: SparkSession, raw_csv_path: str, curated_path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per format: files and bytes the scan opened, bytes it read, and result groups.

    Whatever else the session runs at the same time is counted too.
    """
    raw = raw_source.read_raw_csv(spark, raw_csv_path).where(F.col("year") == F.lit(int(year)))
    curated = {
        "raw_csv": cleanse.curate(raw_source.select_raw_columns(raw)),
        "curated_parquet": lake.read_curated(spark, curated_path),
    }
    costs = []
    for source, fact in curated.items():
        with logged_events(spark) as log:
            carriers = len(explore.carrier_avg_delay(fact, year).collect())  # one row per carrier
        counted = F.lit(carriers).cast("bigint").alias("carriers")
        costs.append(scan_metrics(spark, log).select(F.lit(source).alias("source"), "*", counted))
    return costs[0].unionByName(costs[1])
