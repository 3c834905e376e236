"""Physical-plan checks: pruning reaches the scan, joins broadcast, nothing runs in Python."""

from __future__ import annotations

import re
from math import ceil

import pytest

from tarmac.functions import dealing
from tarmac.plans import etl, jobs, warehouse
from tarmac.sources import raw as raw_source
from tarmac.operators import cleanse, kpis


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_query_prunes_partitions_and_columns(spark, small):
    plan = _plan(jobs.carrier_on_time_year(spark, small))
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "ReadSchema: struct<carrier_code:string,is_on_time:boolean>" in plan


def _daily(spark, small):
    names = raw_source.read_carrier_names(spark, small)
    return kpis.mv_daily_carrier_performance(etl.warehouse_fact(spark, small), names)


def test_aggregates_combine_before_the_shuffle(spark, small):
    plan = _plan(_daily(spark, small))
    assert "partial_count" in plan and "partial_sum" in plan


def test_carrier_names_are_broadcast(spark, small):
    df = _daily(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize(
    "name",
    ["curate_flights", "kpi_summary", "weekday_hour_heatmap", "route_volume_vs_delay", "infer_raw_schema",
     "mv_route_performance", "carrier_ranking", "dim_airport", "missing_months"],
)
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_curation_is_one_dedup_shuffle(spark, small):
    raw = raw_source.read_raw_by_name(spark, small)
    plan = _plan(cleanse.curate(raw))
    assert plan.count("Exchange hashpartitioning") == 1


def test_curation_deals_out_rows_by_month(spark, small):
    """So the partitioned write needs no shuffle of its own."""
    assert "Exchange hashpartitioning(year#" in _plan(cleanse.curate(raw_source.read_raw_by_name(spark, small)))


def test_tasks_of_the_curation_grow_in_number_not_in_size(spark, small, monkeypatch):
    raw = raw_source.read_raw_by_name(spark, small)
    monkeypatch.setattr(dealing, "FLIGHTS_PER_TASK", 1000)
    tasks = int(re.search(r"Exchange hashpartitioning\(year#.*?, (\d+)\)", _plan(cleanse.curate(raw)))[1])
    assert tasks == ceil(raw.count() / 1000) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_fact_is_loaded_without_a_shuffle(spark, small):
    assert "Exchange" not in _plan(warehouse.fact_rows(etl.curated_fact(spark, small), warehouse.FIRST_LOAD))


def test_curated_lake_is_written_once_per_session(spark, small):
    assert etl.curated_lake(spark, small) == etl.curated_lake(spark, small)


def test_warehouse_aggregates_read_the_fact_in_splits(spark, small):
    from tarmac.sources import catalog

    jobs.list_warehouse_objects(spark, small)
    fact = spark.table(catalog.qualified(catalog.DEFAULT_DATABASE, catalog.FACT_TABLE))
    names = raw_source.read_carrier_names(spark, small)
    before = spark.conf.get("spark.sql.sources.bucketing.enabled")
    bucketed = _plan(kpis.mv_daily_carrier_performance(fact, names))
    assert "Bucketed: true" in bucketed
    with catalog.file_split_reads(spark):
        split = _plan(kpis.mv_daily_carrier_performance(fact, names))
    assert "Bucketed: true" not in split
    assert "Exchange hashpartitioning" in split and "partial_count" in split
    assert spark.conf.get("spark.sql.sources.bucketing.enabled") == before
