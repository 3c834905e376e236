"""Reports, KPI tables and one-year analyses of five invented flights, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators import dimensions, explore, kpis, reports

CAUSES = ("Carrier", "Weather", "NAS", "Security", "Late Aircraft")
COLUMNS = (
    "carrier_code string, origin string, dest string, origin_state string, year int, month int, dayofweek int, dep_hour int, "
    "is_on_time boolean, is_cancelled boolean, cancellation_code string, arr_delay_minutes double, carrier_delay double, "
    "weather_delay double, distance int, delay_category string, primary_delay_cause string"
)
FLIGHTS = [
    ("AA", "JFK", "LAX", "NY", 2023, 1, 1, 9, True, False, None, 0.0, 0.0, 0.0, 100, "On Time", "None"),
    ("AA", "JFK", "LAX", "NY", 2023, 1, 1, 9, False, False, None, 30.0, 20.0, 10.0, 101, "Late", "Carrier"),
    ("BB", "LAX", "JFK", "CA", 2023, 1, 2, 12, True, False, None, 0.0, 0.0, 0.0, None, "On Time", "None"),
    ("BB", "LAX", "JFK", "CA", 2022, 1, 2, 17, False, True, "A", 0.0, 0.0, 0.0, 100, "Cancelled", "Cancelled"),
    ("BB", "JFK", "SFO", "NY", 2023, 2, 7, 24, False, False, None, 5.0, 0.0, 5.0, 50, "Late", "Weather"),
]


@pytest.fixture(scope="module")
def flights(spark):
    rows = spark.createDataFrame(FLIGHTS, COLUMNS)
    zero = F.lit(0.0)
    return rows.withColumns(
        {
            "nas_delay": zero, "security_delay": zero, "late_aircraft_delay": zero, "dep_delay_minutes": zero,
            "total_delay_minutes": F.col("carrier_delay") + F.col("weather_delay"),
            "route": F.concat_ws("-", "origin", "dest"),
            "origin_city": F.concat("origin", F.lit(", X")), "dest_city": F.concat("dest", F.lit(", X")), "dest_state": F.lit("S"),
            "day_name": F.lit("day"), "month_name": F.lit("month"), "quarter": F.lit(1), "is_weekend": F.lit(False),
            "flight_date": F.make_date("year", "month", F.lit(1)),
            "date_key": F.col("year") * 10000 + F.col("month") * 100 + 1,
        }
    )


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame([("AA", "Alpha"), ("BB", "Beta"), ("ZZ", "Unseen")], "carrier_code string, carrier_name string")


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


EXPECTED = {
    reports.kpi_summary: {(5, 40.0, 7.0, 20.0)},
    reports.monthly_on_time_yoy: {(2022, 1, 0.0, None, None), (2023, 1, 66.67, 0.0, 66.67), (2023, 2, 0.0, None, None)},
    reports.weekday_pattern: {(1, "Sunday", 2, 15.0, 50.0), (2, "Monday", 2, 0.0, 50.0), (7, "Saturday", 1, 5.0, 0.0)},
    reports.cause_minutes_by_carrier: {
        ("AA", "Carrier", 20.0, 66.67), ("AA", "Weather", 10.0, 33.33), *(("AA", c, 0.0, 0.0) for c in CAUSES[2:]),
        ("BB", "Carrier", 0.0, 0.0), ("BB", "Weather", 5.0, 100.0), *(("BB", c, 0.0, 0.0) for c in CAUSES[2:]),
    },
    reports.primary_cause_distribution: {("Carrier", 1, 50.0), ("Weather", 1, 50.0)},
    reports.severity_distribution: {("On Time", 2, 40.0), ("Late", 2, 40.0), ("Cancelled", 1, 20.0)},
    reports.monthly_cause_trend: {
        *((2022, 1, c, 0.0) for c in CAUSES), (2023, 1, "Carrier", 20.0), (2023, 1, "Weather", 10.0),
        *((2023, 1, c, 0.0) for c in CAUSES[2:]), (2023, 2, "Carrier", 0.0), (2023, 2, "Weather", 5.0),
        *((2023, 2, c, 0.0) for c in CAUSES[2:]),
    },
    reports.route_summary: {
        ("JFK-LAX", 2, 15.0, 101, 1, 50.0, 0, 30.0), ("LAX-JFK", 2, 0.0, 100, 1, 50.0, 1, 0.0), ("JFK-SFO", 1, 5.0, 50, 0, 0.0, 0, 5.0),
    },
    reports.on_time_by_state: {("NY", 3, 33.33), ("CA", 2, 50.0)},
    reports.yearly_seasonal_trend: {("year", 2022, 1, 0.0), ("year", 2023, 4, 50.0), ("month", 1, 4, 50.0), ("month", 2, 1, 0.0)},
    reports.daypart_delay: {("morning", 2, 15.0, 50.0), ("afternoon", 1, 0.0, 100.0), ("evening", 2, 2.5, 0.0)},
    reports.route_volume_vs_delay: {(1, 1, 1, 5.0), (2, 1, 2, 15.0), (3, 1, 2, 0.0)},
    reports.cancellation_reasons: {("BB", 2022, "A", 1, 100.0)},
    explore.carrier_avg_delay: {("AA", 15.0), ("BB", 2.5)},
    kpis.mv_hourly_heatmap: {
        (1, "day", 9, 2023, 2, 15.0, 50.0), (2, "day", 12, 2023, 1, 0.0, 100.0), (2, "day", 17, 2022, 1, 0.0, 0.0), (7, "day", 24, 2023, 1, 5.0, 0.0),
    },
    dimensions.dim_airport: {("JFK", None, "JFK", "NY"), ("LAX", None, "LAX", "CA"), ("SFO", None, "SFO", "S")},
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_results(flights, report):
    got = rows(report(flights))
    assert set(got) == EXPECTED[report] and len(got) == len(EXPECTED[report])


def test_results_in_order(flights):
    assert rows(reports.top_routes(flights, 2)) == [("JFK-LAX", 2), ("LAX-JFK", 2)]
    assert rows(explore.carrier_on_time(flights)) == [("AA", 2, 1, 50.0), ("BB", 2, 1, 50.0)]
    assert rows(explore.delay_category_distribution(flights)) == [("Late", 2, 50.0), ("On Time", 2, 50.0)]
    assert rows(explore.delay_cause_breakdown(flights)) == [("Carrier", 1, 30.0), ("Weather", 1, 5.0)]
    assert rows(explore.busiest_routes(flights)) == [("JFK", "LAX", 2), ("JFK", "SFO", 1), ("LAX", "JFK", 1)]


def test_results_with_carrier_names(flights, names):
    assert set(rows(reports.carrier_ranking(flights, names))) == {("AA", "Alpha", 2, 50.0, 1), ("BB", "Beta", 3, 33.33, 2)}
    tied = set(rows(reports.carrier_ranking(flights.where("year = 2023"), names)))
    assert tied == {("AA", "Alpha", 2, 50.0, 1), ("BB", "Beta", 2, 50.0, 1)}
    assert set(rows(dimensions.dim_carrier(flights, names))) == {("AA", "Alpha"), ("BB", "Beta")}
    day = kpis.mv_daily_carrier_performance(flights, names).where("carrier_code = 'AA'").first()
    assert (day.flight_date, day.carrier_name, day.total_flights, day.on_time_pct) == (dt.date(2023, 1, 1), "Alpha", 2, 50.0)
    assert (day.avg_arr_delay, day.cancellation_rate, day.total_carrier_delay, day.total_weather_delay) == (15.0, 0.0, 20.0, 10.0)
    causes = kpis.mv_monthly_delay_causes(flights, names).where("primary_delay_cause = 'Carrier'").first()
    assert (causes.month, causes.carrier_name, causes.flight_count, causes.avg_delay) == (1, "Alpha", 1, 30.0)


def test_heatmap_cells(flights):
    cells = {(r.dayofweek, h): r[f"h{h}"] for r in reports.weekday_hour_heatmap(flights).collect() for h in range(25)}
    assert {k: v for k, v in cells.items() if v is not None} == {(1, 9): 15.0, (2, 12): 0.0, (2, 17): 0.0, (7, 24): 5.0}


def test_checks_report_what_is_wrong(flights, names):
    dims = {
        "dim_carrier": names.where("carrier_code <> 'BB'"),
        "dim_airport": dimensions.dim_airport(flights).where("airport_code <> 'JFK'"),
        "dim_date": flights.select("date_key").distinct().where("date_key > 20230000"),
    }
    orphans = dict(rows(dimensions.fact_dimension_orphans(flights, dims)))
    assert orphans == {"carrier": 3, "origin": 3, "dest": 2, "date": 1}
    short = {"routes": (kpis.mv_route_performance(flights).where("origin <> 'LAX'"), "total_flights")}
    assert rows(kpis.kpi_reconciliation(short, flights)) == [("routes", 3, 5, False)]
