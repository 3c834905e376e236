"""Warehouse updates: equal to a rebuild, without rewriting rows, and safe to repeat after a stop."""

from __future__ import annotations

import pytest

from tarmac.operators import cleanse, kpis
from tarmac.plans import incremental, warehouse
from tarmac.sources import catalog, curated as lake, raw as raw_source

CUTOFFS = ("2021-09-01 00:00:00+00:00", "2024-01-01 00:00:00+00:00")


@pytest.fixture(scope="module")
def deliveries(spark, odd, tmp_path_factory):
    """Curated rows of three deliveries, and of all raw rows together."""
    raw = raw_source.read_raw_by_name(spark, odd, extra=("source_file", "delivered_at"))
    first, later = incremental.delivered_until(raw, CUTOFFS[0]), incremental.delivered_after(raw, CUTOFFS[0])
    parts = [first, incremental.delivered_until(later, CUTOFFS[1]), incremental.delivered_after(raw, CUTOFFS[1]), raw]
    found = []
    for part in parts:
        path = str(tmp_path_factory.mktemp("delivery") / "rows")
        lake.write_curated(cleanse.curate(part), path)
        found.append(lake.read_curated(spark, path))
    return found


@pytest.fixture(scope="module")
def names(spark, odd):
    return raw_source.read_carrier_names(spark, odd)


def table(spark, database, name):
    return spark.table(catalog.qualified(database, name))


def rows(df):
    return sorted(map(repr, df.collect()))


def check_all(spark, database, everything, names):
    """The fact, its dimensions' keys and the KPI tables hold what a rebuild from all rows gives."""
    want = cleanse.with_flight_date_calendar(everything)
    fact = table(spark, database, "fact_flights")
    assert rows(fact.select(*want.columns)) == rows(want)
    for name, kpi in kpis.KPI_TABLES.items():
        assert rows(table(spark, database, name)) == rows(kpi.table(kpi.sums(want), names)), name
    for name, key in (("dim_date", "date_key"), ("dim_carrier", "carrier_code")):
        assert rows(table(spark, database, name).select(key).distinct()) == rows(want.select(key).distinct().where(f"{key} is not null"))
    airports = want.selectExpr("explode(array(origin, dest)) as airport_code").distinct().where("airport_code is not null")
    assert rows(table(spark, database, "dim_airport").select("airport_code").distinct()) == rows(airports)


def test_updates_equal_a_rebuild(spark, deliveries, names):
    database = "updated_case"
    warehouse.build_warehouse(spark, deliveries[0], names, database)
    held = set(table(spark, database, "fact_flights").inputFiles())
    reports = []
    for load in (2, 3):
        reports.append(warehouse.update_warehouse(spark, deliveries[load - 1], names, load, database).collect())
    check_all(spark, database, deliveries[3], names)
    assert held <= set(table(spark, database, "fact_flights").inputFiles())
    for before, after in zip(*reports):
        assert before.rows_after == after.rows_before and after.rows_before + after.rows_added == after.rows_after
        assert table(spark, database, after.table_name).count() == after.rows_after
    # A finished load that is run again changes nothing and reports the same.
    assert warehouse.update_warehouse(spark, deliveries[2], names, 3, database).collect() == reports[1]
    assert warehouse.update_warehouse(spark, deliveries[1], names, 2, database).collect() == reports[0]
    check_all(spark, database, deliveries[3], names)
    with pytest.raises(ValueError):
        warehouse.update_warehouse(spark, deliveries[2], names, 5, database)


def test_stopped_load_is_completed_by_running_it_again(spark, deliveries, names, monkeypatch):
    database = "stopped_case"
    warehouse.build_warehouse(spark, deliveries[0], names, database)
    second = deliveries[1].union(deliveries[2]).distinct()

    class Stop(Exception):
        pass

    steps = []
    for function in ("append_missing", "materialize", "set_finished_load"):

        def counted(*args, original=getattr(catalog, function)):
            if len(steps) == stop_at:
                raise Stop
            steps.append(original.__name__)
            original(*args)

        monkeypatch.setattr(catalog, function, counted)
    for stop_at in (1, 2, 7, 12):  # after the fact, among dimensions and KPI tables, before the end
        steps.clear()
        with pytest.raises(Stop):
            warehouse.update_warehouse(spark, second, names, 2, database)
        assert len(steps) == stop_at and catalog.finished_load(spark, database) == 1
    stop_at = None
    report = {r.table_name: r for r in warehouse.update_warehouse(spark, second, names, 2, database).collect()}
    assert report["fact_flights"].rows_added > 0 and report["dim_date"].rows_added > 0
    check_all(spark, database, deliveries[3], names)


def test_an_empty_delivery_adds_nothing(spark, deliveries, names):
    database = "empty_case"
    warehouse.build_warehouse(spark, deliveries[0], names, database)
    report = warehouse.update_warehouse(spark, deliveries[0].limit(0), names, 2, database).collect()
    assert all(r.rows_added == r.rows_changed == 0 and r.rows_before == r.rows_after > 0 for r in report)
    report = warehouse.update_warehouse(spark, deliveries[0], names, 3, database).collect()
    assert all(r.rows_added == r.rows_changed == 0 for r in report)


def test_half_appended_rows_are_completed(spark, deliveries, names):
    """A stop while files are being put in place can leave some of them."""
    database = "half_case"
    warehouse.build_warehouse(spark, deliveries[0], names, database)
    some = warehouse.fact_rows(deliveries[1].where("carrier_code < 'F'"), 2)
    catalog.append_missing(some, spark, database, "fact_flights", ("row_key", "row_check"))
    warehouse.update_warehouse(spark, deliveries[1], names, 2, database)
    warehouse.update_warehouse(spark, deliveries[2], names, 3, database)
    check_all(spark, database, deliveries[3], names)
