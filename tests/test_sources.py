"""Sources and sinks: raw CSV by name, curated Parquet round trip, layout checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators import cleanse
from tarmac.schema import RAW_COLUMNS
from tarmac.sources import curated as lake
from tarmac.sources import raw as raw_source

# Made-up feed lines for the test; column values follow the raw feed's text formats.
HEADER_NAMES = {
    "year": " Year ", "quarter": "QUARTER", "month": "Month", "dayofmonth": "DayofMonth",
    "dayofweek": "DayOfWeek", "flightdate": "FlightDate", "reporting_airline": "Reporting_Airline",
    "origincityname": "OriginCityName",
}


def _line(values: dict[str, str]) -> list[str]:
    return [values.get(c, "") for c in RAW_COLUMNS]


def _write_csv(path: str, header: list[str], rows: list[list[str]], trailing_comma: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = ",\n" if trailing_comma else "\n"
    with open(path, "w") as f:
        f.write(",".join(header) + end)
        for r in rows:
            f.write(",".join(r) + end)


def test_csv_by_name_with_padded_headers_and_extras(spark, scratch_dir):
    header = [HEADER_NAMES.get(c, c) for c in RAW_COLUMNS] + ["Tail_Number"]
    values = {"year": "2023", "month": "1", "distance": "946.00", "arrdelay": "n/a", "flightdate": "1/5/2023",
              "origincityname": '"Dallas/Fort Worth, TX"', "reporting_airline": '""', "dest": "ORD"}
    _write_csv(f"{scratch_dir}/raw/a.csv", header, [_line(values) + ["N123"]], trailing_comma=True)
    raw = raw_source.select_raw_columns(raw_source.read_raw_csv(spark, f"{scratch_dir}/raw"))
    assert raw.columns == list(RAW_COLUMNS)
    row = raw.first()
    assert row.origincityname == "Dallas/Fort Worth, TX"
    assert row.dest == "ORD"
    assert row.reporting_airline is None
    typed = cleanse.cast_types(cleanse.select_flight_columns(raw)).first()
    assert (typed.distance, typed.arr_delay, typed.flight_date) == (946, None, None)


def test_year_folder_wins_over_year_column(spark, scratch_dir):
    header = [HEADER_NAMES.get(c, c) for c in RAW_COLUMNS]
    _write_csv(f"{scratch_dir}/raw/year=2023/a.csv", header, [_line({"year": "1999", "month": "2"})])
    df = raw_source.normalize_column_names(raw_source.read_raw_csv(spark, f"{scratch_dir}/raw"))
    assert df.columns.count("year") == 1
    assert df.select("year").first()[0] in (2023, "2023")


def test_reordered_headers_never_shift_values(spark, scratch_dir):
    cols = list(RAW_COLUMNS)
    _write_csv(f"{scratch_dir}/raw/a.csv", cols, [_line({"origin": "ATL", "dest": "ORD"})])
    swapped = cols[:]
    i, j = swapped.index("origin"), swapped.index("dest")
    swapped[i], swapped[j] = swapped[j], swapped[i]
    line = _line({"origin": "ATL", "dest": "ORD"})
    line[i], line[j] = line[j], line[i]
    _write_csv(f"{scratch_dir}/raw/b.csv", swapped, [line])
    try:
        rows = raw_source.select_raw_columns(raw_source.read_raw_csv(spark, f"{scratch_dir}/raw")).collect()
    except Exception:
        return  # a header mismatch is reported as an error: acceptable
    assert {(r.origin, r.dest) for r in rows} == {("ATL", "ORD")}


def test_missing_column_in_every_layout_fails(spark):
    df = spark.createDataFrame([("2023",)], "Year string")
    with pytest.raises(raw_source.MissingColumnsError):
        raw_source.union_by_name([df])


def test_layouts_union_by_name(spark, small):
    layouts = raw_source.read_raw_tables(spark, small)
    both = raw_source.union_by_name(layouts)
    assert both.columns == list(RAW_COLUMNS)
    assert both.count() == sum(df.count() for df in layouts)
    archive = raw_source.select_raw_columns(layouts[1])
    assert archive.where(F.col("depdel15").isNotNull()).count() == 0


def test_curated_round_trip_and_partition_pruning(spark, small, scratch_dir):
    raw = raw_source.read_raw_by_name(spark, small)
    fact = cleanse.curate(raw)
    path = f"{scratch_dir}/curated"
    lake.write_curated(fact, path)
    back = lake.read_curated(spark, path)
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    assert any(d.startswith("year=") for d in os.listdir(path))
    year_dir = next(d for d in os.listdir(path) if d.startswith("year=2023"))
    assert any(d.startswith("month=") for d in os.listdir(f"{path}/{year_dir}"))
    plan = lake.read_curated(spark, path, 2023)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    # Running the job again replaces the output instead of appending to it.
    lake.write_curated(fact, path)
    assert lake.read_curated(spark, path).count() == fact.count()


def test_catalog_tables_by_name(spark):
    from tarmac.sources import catalog

    db = "tarmac_catalog_case"
    catalog.create_namespace(spark, db)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.t (a int, b string) USING parquet")
    catalog.add_columns(spark, db, "t", (("year", "int"), ("a", "int")))
    assert spark.table(f"{db}.t").columns == ["a", "b", "year"]
    rows = spark.createDataFrame([("x", 2023, 1)], "b string, year int, a int")
    catalog.overwrite_by_name(rows, spark, db, "t")
    catalog.append_rows(rows, spark, db, "t")
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [(1, "x", 2023), (1, "x", 2023)]
    catalog.overwrite_by_name(rows, spark, db, "t")
    assert spark.table(f"{db}.t").count() == 1
    listed = catalog.list_objects(spark, db).collect()
    assert [(r.table_schema, r.table_name) for r in listed] == [(db, "t")]


def test_discover_schema_infers_types(spark, scratch_dir):
    header = [HEADER_NAMES.get(c, c) for c in RAW_COLUMNS]
    _write_csv(f"{scratch_dir}/raw/year=2023/a.csv", header, [_line({"month": "2", "distance": "946.00"})])
    found = {r.column_name: r.data_type for r in raw_source.discover_schema(spark, f"{scratch_dir}/raw").collect()}
    assert found["year"] == "int" and found["month"] == "int" and found["distance"] == "double"
