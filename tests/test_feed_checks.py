"""Quarantine of faulty raw rows, merging of revised flight lines, and the KPI stream's edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.plans import quarantine, revisions
from tarmac.plans.scan_cost import logged_events
from tarmac.schema import RAW_COLUMNS

DAY = dt.datetime(2024, 1, 1)
LINE = "year string, month string, dayofmonth string, reporting_airline string, flight_number_reporting_airline string, origin string, dest string, delivered_at timestamp, tail_number string, depdelay string, arrdelay string, cancelled string, cancellationcode string, diverted string"


def raw_rows(spark, *rows):
    """Raw rows with the given values, all other columns NULL."""
    names = [*RAW_COLUMNS, "source_file"]
    made = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], ", ".join(f"`{c}` string" for c in names))
    return made.withColumn("delivered_at", F.lit(DAY))


def test_faulty_rows_are_set_apart(spark, scratch_dir):
    good = {"flightdate": "2023-05-07", "reporting_airline": "AA", "origin": "JFK", "dest": "", "depdelay": " 12.00 "}
    bad = good | {"arrdelay": "n/a", "flightdate": "5/7/2023", "origin": None}
    stored = quarantine.store_validated(spark, {"feed": raw_rows(spark, good, good, bad)}, scratch_dir)
    found = quarantine.quarantined_rows(stored).collect()
    assert [(r.table_name, r.unreadable, r.missing) for r in found] == [("feed", "arrdelay,flightdate", "origin")]
    accepted = stored["feed"].where("status = 'accepted'")
    assert [r.depdelay for r in accepted.collect()] == [" 12.00 "] * 2
    empty = quarantine.store_validated(spark, {"none": raw_rows(spark, good).limit(0)}, scratch_dir)
    assert quarantine.quarantined_rows(empty).count() == 0


def test_validated_rows_are_stored_without_sorting_them(spark, scratch_dir):
    with logged_events(spark) as log:
        quarantine.store_validated(spark, {"feed": raw_rows(spark, {"origin": "JFK"})}, scratch_dir)
    plans = spark.read.text(log).where("value LIKE '%sparkPlanInfo%'")
    assert plans.count() > 0 and plans.where(F.col("value").contains('"nodeName":"Sort"')).count() == 0


def test_merging_revisions_in_any_order_and_again(spark, scratch_dir):
    def line(number, day, delay, month="1"):
        return ("2023", month, "5", "AA", number, "JFK", "LAX", DAY + dt.timedelta(days=day), "N1", delay, delay, "0", None, "0")

    first = spark.createDataFrame([line("1", 0, "5"), line("1", 0, "5"), line("2", 0, "7", "01"), line(None, 0, "1"), line(None, 0, "2")], LINE)
    later = spark.createDataFrame([line("1", 9, "6")], LINE)
    want = [("1", 2, "6"), ("2", 1, "7"), (None, 1, "1"), (None, 1, "2")]
    for name, order in (("a", (first, later)), ("b", (later, first)), ("c", (first, later, first, later))):
        for delivery in order:
            merged = revisions.merge_delivery(spark, delivery, f"{scratch_dir}/{name}")
        rows = [(r.flight_number_reporting_airline, r.versions, r.depdelay) for r in merged.collect()]
        assert sorted(rows, key=str) == sorted(want, key=str)
    assert {r.month for r in merged.collect()} == {"1", "01"}


def test_whole_lines_are_shuffled_once(spark, scratch_dir):
    """By month, in which they are also written; of stored lines only fingerprints are shuffled."""
    line = spark.createDataFrame([("2023", "1", "5", "AA", "1", "JFK", "LAX", DAY, "N1", "5", "5", "0", None, "0")], LINE)
    with logged_events(spark) as log:
        revisions.merge_delivery(spark, line, scratch_dir)
    plans = spark.read.text(log).where("value LIKE '%sparkPlanInfo%'")
    assert plans.count() > 0 and plans.where(F.col("value").contains("REBALANCE_PARTITIONS")).count() == 0
    fresh = line.withColumn(revisions.FEED_MONTH, F.concat("year", "month"))
    with revisions.dealt_alike(spark):
        plan = revisions.new_lines(fresh, fresh)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange hashpartitioning(feed_month") == 2
