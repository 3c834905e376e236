"""The model of late arrivals: calibrated on real flights, clear on clear cases, and never without an answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.plans import etl, late_arrivals

CUTOFF = "2025-01-01"


def squared_error(probability):
    return F.avg(F.pow(probability - F.col("is_late").cast("double"), 2))


def test_no_worse_than_the_share_of_late_flights(spark, small, scratch_dir):
    fact = etl.curated_fact(spark, small)
    learned = fact.where(f"flight_date < '{CUTOFF}' AND arr_delay IS NOT NULL").orderBy(F.xxhash64(*fact.columns)).limit(10_000)
    rows = learned.unionByName(fact.where(f"flight_date >= '{CUTOFF}'"))
    late_arrivals.train(rows, CUTOFF, f"{scratch_dir}/model")
    scored = late_arrivals.score(rows, CUTOFF, f"{scratch_dir}/model")
    share = scored.agg(F.avg(F.col("is_late").cast("double"))).first()[0]
    errors = scored.agg(squared_error(F.col("late_probability")), squared_error(F.lit(share)), F.count_if(F.col("late_probability").isNull()))
    model, constant, missing = errors.first()
    assert scored.count() > 500 and missing == 0 and model <= 1.02 * constant, model / constant


@pytest.mark.parametrize("column", ["carrier_code", "origin", "scheduled_dep_time"])
def test_clear_cases(spark, scratch_dir, column):
    """Made-up flights: those of one carrier, airport or hour are late, others never."""
    values = {"carrier_code": "'C' || id % 5", "origin": "'O' || id % 7", "scheduled_dep_time": "id % 6 * 100 + 5"}
    flights = spark.range(40_000).selectExpr(
        *(f"{e} AS {c}" for c, e in values.items()), "'D' || id % 11 AS dest",
        "IF(id < 30000, date'2024-03-01', date'2025-03-01') + int(id % 23) AS flight_date",
    )
    late = flights.select(F.min(column)).first()[0]
    rows = flights.withColumn("arr_delay", F.when(F.col(column) == late, 90.0).otherwise(0.0))
    late_arrivals.train(rows, CUTOFF, f"{scratch_dir}/model")
    scored = late_arrivals.score(rows, CUTOFF, f"{scratch_dir}/model")
    bounds = scored.groupBy("is_late").agg(F.min("late_probability").alias("low"), F.max("late_probability").alias("high"))
    found = {r.is_late: r for r in bounds.collect()}
    assert found[True].low > 0.9 and found[False].high < 0.1


def test_nothing_to_learn_from(spark, small, scratch_dir):
    rows = etl.curated_fact(spark, small).where(f"flight_date >= '{CUTOFF}'").limit(5)
    late_arrivals.train(rows, CUTOFF, f"{scratch_dir}/model")
    scored = late_arrivals.score(rows, CUTOFF, f"{scratch_dir}/model").collect()
    assert len(scored) == 5 and all(r.late_probability == pytest.approx(0.5) for r in scored)
