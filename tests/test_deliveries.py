"""New data in a folder, rebuilds beside open readers, values out of range, and empty input."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.functions.ratios import exact_ratio, ratio_key
from tarmac.operators import dimensions, quality, reports
from tarmac.plans import etl, jobs
from tarmac.sources import curated as lake
from tarmac.sources import raw as raw_source


@pytest.fixture()
def landing(spark, small, scratch_dir):
    """A data folder with half of the flights."""
    for table in (*raw_source.RAW_TABLES, raw_source.CARRIER_TABLE):
        rows = spark.read.parquet(f"{small}/{table}.parquet")
        half = rows if table == raw_source.CARRIER_TABLE else rows.where(F.col("DayofMonth").cast("int") <= 15)
        half.coalesce(1).write.parquet(f"{scratch_dir}/{table}.parquet")
    return scratch_dir


def test_results_follow_new_deliveries_and_open_readers_survive(spark, small, landing):
    first = jobs.kpi_summary(spark, landing).first()
    open_reader = jobs.mv_route_performance(spark, landing)
    routes = open_reader.agg(F.sum("total_flights")).first()[0]
    assert routes == first.total_flights
    rest = spark.read.parquet(f"{small}/flight_records.parquet").where(F.col("DayofMonth").cast("int") > 15)
    rest.coalesce(1).write.mode("append").parquet(f"{landing}/flight_records.parquet")
    second = jobs.kpi_summary(spark, landing).first()
    assert second.total_flights > first.total_flights
    assert jobs.mv_route_performance(spark, landing).agg(F.sum("total_flights")).first()[0] == second.total_flights
    assert open_reader.agg(F.sum("total_flights")).first()[0] == routes


def test_kpi_summary_by_hand(spark):
    flights = spark.createDataFrame([(False, False, 30.0), (False, True, 0.0)], "is_on_time boolean, is_cancelled boolean, arr_delay_minutes double")
    assert tuple(reports.kpi_summary(flights).first()) == (2, 0.0, 15.0, 50.0)


def test_date_dimension_keeps_a_date_with_a_number_out_of_range(spark):
    row = (20230105, dt.date(2023, 1, 5), 2023, 99999, 1, "January", 5, 4, "Wednesday", False)
    names = "date_key int, flight_date date, year int, quarter int, month int, month_name string, dayofmonth int, dayofweek int, day_name string, is_weekend boolean"
    found = dimensions.dim_date(spark.createDataFrame([row], names)).first()
    assert (found.date_key, found.quarter, found.week_of_year) == (20230105, None, 1)


def test_ratios_of_fractions_and_of_large_counts(spark):
    one = spark.range(1)
    half = exact_ratio(F.lit(1.5), F.lit(2.6), 2, 100)
    small_part = exact_ratio(F.lit(0.1), F.lit(0.4), 2, 100)
    large = F.lit(4 * 10**9).cast("decimal(19,0)")
    assert tuple(one.select(half, small_part, exact_ratio(large * large, large * (large + large), 2, 100)).first()) == (57.69, 25.0, 50.0)


@pytest.mark.parametrize("at_once", [quality.MONTHS_AT_ONCE, 7])
def test_missing_months_of_any_year(spark, monkeypatch, at_once):
    monkeypatch.setattr(quality, "MONTHS_AT_ONCE", at_once)
    rows = [("2023", "1"), ("2023", "3"), ("2023", "3"), ("12023", "1"), ("2030", "13"), (None, "2"), ("-1", "12"), ("0", "2")]
    raw = spark.createDataFrame(rows, "year string, month string")
    got = [tuple(r) for r in quality.missing_months(raw).collect()]
    first, last = -1 * 12 + 11, 12023 * 12
    present = {first, 0 * 12 + 1, 2023 * 12, 2023 * 12 + 2, last}
    assert got == [(m // 12, m % 12 + 1) for m in range(first, last) if m not in present]
    assert quality.missing_months(raw.limit(0)).count() == quality.missing_months(raw.limit(1)).count() == 0


def test_ratios_that_only_exact_fractions_tell_apart(spark):
    """The first two are one double, the next two one fraction."""
    pairs = [(10**17 + 1, 2 * 10**17 + 1), (10**17 + 2, 2 * 10**17 + 3), (1, 3), (10**17, 3 * 10**17), (7, 7), (0, 9)]
    assert pairs[0][0] / pairs[0][1] == pairs[1][0] / pairs[1][1]
    ratios = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, n long, d long")
    ranked = ratios.withColumn("rank", F.rank().over(Window.orderBy(F.desc(ratio_key(F.col("n"), F.col("d"))))))
    exact = [Fraction(*pair) for pair in pairs]
    assert {r.i: r["rank"] for r in ranked.collect()} == {i: 1 + sum(x > y for x in exact) for i, y in enumerate(exact)}


def test_weekday_names_by_first_day_of_the_week(spark, small):
    sunday = {r.dayofweek: r for r in jobs.weekday_pattern(spark, small).collect()}
    monday = {r.dayofweek: r for r in jobs.weekday_pattern(spark, small, "monday").collect()}
    assert (sunday[1].day_name, monday[1].day_name, monday[7].day_name, monday[9].day_name) == ("Sunday", "Monday", "Sunday", "Saturday")
    assert {k: r.total_flights for k, r in sunday.items()} == {k: r.total_flights for k, r in monday.items()}


def test_empty_tables(spark, small, scratch_dir):
    for table in raw_source.RAW_TABLES:
        spark.read.parquet(f"{small}/{table}.parquet").limit(0).write.parquet(f"{scratch_dir}/{table}.parquet")
    report = etl.run_curation_job(spark, scratch_dir, f"{scratch_dir}/out")
    assert (report.raw_rows, report.rows_after_dedup) == (0, 0)
    schema = jobs.infer_raw_schema(spark, scratch_dir).collect()
    assert len(schema) > 70 and {(r.non_null, r.inferred_type) for r in schema} == {(0, "string"), (0, "timestamp")}
