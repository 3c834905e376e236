"""Unit tests of the Column builders on hand-written rows: every threshold, tie and NULL branch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.functions import derive
from tarmac.functions.parse import integer_sql, parse_date, parse_integer, parse_number
from tarmac.functions.ratios import exact_ratio
from tarmac.operators import cleanse

CAUSE_COLS = ("carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay")

# (cancelled, arr_delay, causes or None) -> (is_on_time, delay_category, primary_delay_cause, total)
EDGE_ROWS = [
    ((0.0, -5.0, None), (True, "On-Time", "None", 0.0)),
    ((0.0, 0.0, (9, 0, 0, 0, 0)), (True, "On-Time", "None", 9.0)),
    ((0.0, 1.0, None), (True, "Minor (1-15 min)", "Other", 0.0)),
    ((0.0, 15.0, (0, 0, 15, 0, 0)), (True, "Minor (1-15 min)", "NAS", 15.0)),
    ((0.0, 16.0, (8, 8, 0, 0, 0)), (False, "Moderate (16-60 min)", "Carrier", 16.0)),
    ((0.0, 60.0, (0, 30, 30, 0, 0)), (False, "Moderate (16-60 min)", "Weather", 60.0)),
    ((0.0, 61.0, (1, 0, 30, 30, 0)), (False, "Severe (1-3 hrs)", "NAS", 61.0)),
    ((0.0, 180.0, (0, 0, 0, 90, 90)), (False, "Severe (1-3 hrs)", "Security", 180.0)),
    ((0.0, 181.0, (90, 0, 0, 0, 91)), (False, "Extreme (3+ hrs)", "Late Aircraft", 181.0)),
    ((1.0, None, None), (False, "Cancelled", "Cancelled", 0.0)),
    ((1.0, 5.0, None), (True, "Cancelled", "Cancelled", 0.0)),
    ((0.0, None, None), (False, "Unknown", "Other", 0.0)),
    ((None, None, (0, 7, 0, 0, 0)), (False, "Unknown", "Weather", 7.0)),
]


def test_edge_rows(spark):
    rows = []
    for (cancelled, arr, causes), _ in EDGE_ROWS:
        c = [float(x) for x in causes] if causes else [None] * 5
        rows.append((cancelled, arr, *c))
    df = spark.createDataFrame(
        rows, "cancelled double, arr_delay double, " + ", ".join(f"{c} double" for c in CAUSE_COLS)
    )
    filled = df.fillna(0.0, subset=list(CAUSE_COLS) + ["cancelled"])
    out = filled.select(
        derive.is_on_time().alias("t"),
        derive.delay_category().alias("cat"),
        derive.primary_delay_cause().alias("cause"),
        derive.total_delay_minutes().alias("total"),
    ).collect()
    assert [tuple(r) for r in out] == [want for _, want in EDGE_ROWS]


def test_calendar_labels(spark):
    df = spark.createDataFrame([(1, 12), (2, 13), (7, None), (9, 1), (None, 11)], "dow int, month int")
    out = df.select(
        derive.day_name("dow"), derive.is_weekend("dow"), derive.month_name("month")
    ).collect()
    assert [tuple(r) for r in out] == [
        ("Sunday", True, "December"),
        ("Monday", False, "December"),
        ("Saturday", True, "December"),
        ("Saturday", False, "January"),
        ("Saturday", False, "November"),
    ]


def test_dep_hour_route_date_key_city(spark):
    df = spark.createDataFrame(
        [(5, "ATL", "ORD", "2023-01-05", "Dallas/Fort Worth, TX"),
         (730, None, "ORD", None, "Guam"),
         (2400, "ATL", None, "2023-02-30", "Saint X, ST, extra"),
         (None, "SEA", "MIA", "2023-12-31", None)],
        "t bigint, o string, d string, fd string, city string",
    )
    out = df.select(
        derive.dep_hour("t"), derive.route("o", "d"), derive.date_key(parse_date("fd")),
        derive.city_name("city"), derive.week_of_year(parse_date("fd")),
    ).collect()
    assert [tuple(r) for r in out] == [
        (0, "ATL-ORD", 20230105, "Dallas/Fort Worth", 1),
        (7, None, None, "Guam", None),
        (24, None, None, "Saint X", None),
        (None, "SEA-MIA", 20231231, None, 52),
    ]
    w = spark.range(1).select(derive.week_of_year(F.to_date(F.lit("2023-01-01")))).first()[0]
    assert w == 52


def test_flags_only_exactly_one(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (None,), (2.0,)], "c double")
    out = [r[0] for r in df.select(derive.is_cancelled("c")).collect()]
    assert out == [True, False, False, False]


@pytest.mark.parametrize(
    "text, as_int, as_double",
    [
        ("946.00", 946, 946.0),
        ("-946.7", -946, -946.7),
        (" 12.00 ", 12, 12.0),
        ("0730", 730, 730.0),
        ("n/a", None, None),
        ("1e5", None, None),
        ("NaN", None, None),
        ("2147483648", None, 2147483648.0),
        (".5", 0, 0.5),
        ("", None, None),
        (None, None, None),
    ],
)
def test_strict_number_casts(spark, text, as_int, as_double):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_integer("s"), parse_number("s")).first()
    assert tuple(got) == (as_int, as_double)


def test_bigint_keeps_all_digits(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",)], "s string")
    assert [r[0] for r in df.select(parse_integer("s", "bigint")).collect()] == [9223372036854775807, None]


def test_long_and_short_integers_agree(spark):
    """Text of 15 characters is read as a double, longer text as a decimal."""
    texts = ["2147483647.9999", "2147483647.99999", "2147483648.0000", "2147483648.00000", "-0.999999999999", "99999999999999.9", "123456789012345.9"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [tuple(r) for r in df.select(parse_integer("s"), parse_integer("s", "bigint")).collect()]
    assert got == [
        (2147483647, 2147483647), (2147483647, 2147483647), (None, 2147483648), (None, 2147483648), (0, 0),
        (None, 99999999999999), (None, 123456789012345),
    ]


def test_dates_of_ten_characters(spark):
    """Forms that a plain cast would take or that only look like dates; made up for the test."""
    texts = ["2023-01-5 ", "2023-01-5T", " 2023-1-05", "10/12/2023", "+202-01-01", "2023- 1-05", "0001-01-01", "9999-12-31"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_date("s").cast("string")).collect()]
    assert got == [None] * 6 + ["0001-01-01", "9999-12-31"]


def test_short_integers_are_not_read_as_decimals():
    """Reading a decimal takes several times longer than reading a double."""
    short, long = integer_sql("s").split(" ELSE ")
    assert "length(`s`)" in short and "DECIMAL" not in short and "DECIMAL" in long


def test_dates_only_iso(spark):
    df = spark.createDataFrame([("2023-01-05",), ("1/5/2023",), ("2023-1-5",), ("2023-02-30",), (" 2023-01-05",)], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert [str(g) if g else None for g in got] == ["2023-01-05", None, None, None, None]


@pytest.mark.parametrize(
    "n, d, decimals, scale, want",
    [
        (41, 40, 2, 1, 1.03),      # 1.025 rounds up although its nearest double is below
        (1, 8, 2, 1, 0.13),
        (1, 3, 2, 100, 33.33),
        (2, 3, 2, 100, 66.67),
        (-41, 40, 2, 1, -1.03),    # halves away from zero
        (0, 7, 1, 100, 0.0),
        (5, 0, 2, 100, None),      # empty group
        (15, 2, 0, 1, 8.0),
        (30, 2, 2, 1, 15.0),
    ],
)
def test_exact_ratio(spark, n, d, decimals, scale, want):
    df = spark.createDataFrame([(float(n), d)], "n double, d bigint")
    got = df.select(exact_ratio(F.col("n"), F.col("d"), decimals, scale)).first()[0]
    assert got == want


def test_exact_ratio_matches_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal

    pairs = [(n, d) for d in range(1, 120) for n in range(0, 3 * d, 7)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select("n", "d", exact_ratio(F.col("n"), F.col("d"), 2, 100).alias("r")).collect()
    for r in got:
        want = float((Decimal(100 * r.n) / Decimal(r.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert r.r == want, (r.n, r.d)


def test_fill_then_dedup_merges_null_and_zero(spark):
    """Two raw lines differing only in NULL against 0.00 in a cause column give one curated row."""
    from tarmac.schema import RAW_COLUMNS

    base = {c: None for c in RAW_COLUMNS}
    base.update(year="2023", month="1", quarter="1", dayofmonth="5", dayofweek="5", flightdate="2023-01-05",
                reporting_airline="AA", origin="ATL", dest="ORD", arrdelay="20.00", cancelled="0.00")
    other = dict(base, carrierdelay="0.00")
    df = spark.createDataFrame([tuple(base[c] for c in RAW_COLUMNS), tuple(other[c] for c in RAW_COLUMNS)],
                               ", ".join(f"{c} string" for c in RAW_COLUMNS))
    assert cleanse.curate(df).count() == 1


def test_lines_that_differ_in_no_curated_column_are_one_flight(spark):
    """Of the status indicators only 1 counts; the texts are made up for the test."""
    from tarmac.schema import RAW_COLUMNS

    lines = [("0", "2023-01-05x"), ("2", "n/a"), (None, None), ("1", "n/a"), ("1.0", None), ("0", "2023-01-05")]
    rows = [tuple({"cancelled": c, "flightdate": d, "origin": "ATL"}.get(name) for name in RAW_COLUMNS) for c, d in lines]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    got = cleanse.curate(df).select("is_cancelled", "delay_category", F.col("flight_date").cast("string")).collect()
    assert sorted(map(str, map(tuple, got))) == [
        "(False, 'Unknown', '2023-01-05')", "(False, 'Unknown', None)", "(True, 'Cancelled', None)",
    ]


def test_monday_first_week_labels(spark):
    df = spark.createDataFrame([(1,), (6,), (7,), (None,)], "dow int")
    out = df.select(derive.day_name("dow", "monday"), derive.is_weekend("dow", "monday")).collect()
    assert [tuple(r) for r in out] == [("Monday", False), ("Saturday", True), ("Sunday", True), ("Saturday", False)]
