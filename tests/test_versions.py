"""Months of a curated dataset are replaced all at once, or not at all."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.schema import CURATED_SCHEMA
from tarmac.sources import versions


def flights(spark, *months):
    """One invented flight per (year, month, carrier)."""
    rows = spark.createDataFrame(months, "year int, month int, carrier_code string")
    return rows.select(*(c.name if c.name in rows.columns else F.lit(None).cast(c.dataType).alias(c.name) for c in CURATED_SCHEMA))


def held(spark, path):
    return sorted(((r.year, r.month, r.carrier_code) for r in versions.read_current(spark, path).collect()), key=str)


def test_a_load_that_stops_leaves_the_old_months_readable(spark, scratch_dir):
    versions.replace_months(flights(spark, (2023, 1, "old"), (2023, 2, "old"), (None, None, "old")), scratch_dir)
    open_reader = versions.read_current(spark, scratch_dir)
    before = held(spark, scratch_dir)
    new = flights(spark, (2023, 2, "new"), (2023, 2, "more"), (None, None, "new"))
    versions.write_load(new, scratch_dir, "stopped")  # the load ends here, before its months are listed
    assert held(spark, scratch_dir) == before == [(2023, 1, "old"), (2023, 2, "old"), (None, None, "old")]
    for _ in range(2):
        versions.replace_months(new, scratch_dir)
        assert held(spark, scratch_dir) == [(2023, 1, "old"), (2023, 2, "more"), (2023, 2, "new"), (None, None, "new")]
    assert open_reader.count() == 3


def test_loads_without_rows(spark, scratch_dir):
    versions.replace_months(flights(spark, (2023, 1, "x")).limit(0), scratch_dir)
    assert held(spark, scratch_dir) == []
