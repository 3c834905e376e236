"""Laws the results must obey whatever the data: reconciliation, idempotence, key coverage."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators import cleanse, quality
from tarmac.plans import etl, jobs
from tarmac.schema import CAUSES


def test_kpi_tables_account_for_every_fact_row(spark, odd):
    rows = jobs.kpi_reconciliation(spark, odd).collect()
    assert len(rows) == 4 and all(r.matches for r in rows)


def test_dedup_is_idempotent_and_curation_repeatable(spark, odd):
    fact = etl.curated_fact(spark, odd)
    assert cleanse.deduplicate(fact).count() == fact.count()
    again = jobs.curate_flights(spark, odd)
    assert again.exceptAll(fact).count() == 0 and fact.exceptAll(again).count() == 0


def test_every_key_is_in_its_dimension(spark, odd):
    assert {r.check_name: r.orphan_rows for r in jobs.fact_dimension_orphans(spark, odd).collect()} == {
        "carrier": 0, "origin": 0, "dest": 0, "date": 0,
    }


def test_primary_cause_names_a_largest_cause(spark, odd):
    fact = etl.curated_fact(spark, odd)
    top = F.greatest(*[F.col(c) for c, _ in CAUSES])
    named = None
    for c, label in CAUSES:
        cond = (F.col("primary_delay_cause") == label) & (F.col(c) == top)
        named = cond if named is None else named | cond
    labelled = fact.where(F.col("primary_delay_cause").isin(*[label for _, label in CAUSES]))
    assert labelled.where(~named).count() == 0
    assert labelled.count() > 0


def test_sketch_estimates_within_five_percent(spark, small):
    fact = etl.curated_fact(spark, small)
    est = {r.year: r for r in quality.approx_distinct_by_year(fact).collect()}
    exact = fact.groupBy("year").agg(
        F.count_distinct("carrier_code").alias("carriers"),
        F.count_distinct("route").alias("routes"),
    ).collect()
    airports = (
        fact.select("year", F.explode(F.array("origin", "dest")).alias("a"))
        .groupBy("year").agg(F.count_distinct("a").alias("airports")).collect()
    )
    ap = {r.year: r.airports for r in airports}
    for r in exact:
        e = est[r.year]
        for got, want in ((e.carriers, r.carriers), (e.routes, r.routes), (e.airports, ap[r.year])):
            assert abs(got - want) <= 0.05 * want


def test_incremental_reload_equals_full_rebuild(spark, odd):
    fact = etl.curated_fact(spark, odd)
    for cutoff in ("2020-06-01 00:00:00+00:00", "2023-03-15 12:00:00+00:00"):
        got = jobs.incremental_month_reload(spark, odd, cutoff)
        assert got.exceptAll(fact).count() == 0 and fact.exceptAll(got).count() == 0


def test_warehouse_build_twice_keeps_the_same_tables(spark, small):
    first = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, small).collect()}
    second = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, small).collect()}
    assert first == second and len(first) == 8
    listed = jobs.list_warehouse_objects(spark, small).collect()
    assert sorted(r.table_name for r in listed) == sorted(first)
    assert all(r.table_schema == "analytics" for r in listed)


def test_yearly_seasonal_kinds_each_cover_the_fact(spark, small):
    total = etl.warehouse_fact(spark, small).count()
    rows = jobs.yearly_seasonal_trend(spark, small).collect()
    for kind in ("year", "month"):
        assert sum(r.total_flights for r in rows if r.grouping == kind) == total
