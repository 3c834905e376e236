"""A curated dataset whose months are replaced all at once.

Every load writes its months into a folder of its own below ``rows`` and then, as its last step, one
small file below ``loads`` that lists them.  Readers take each month from the latest listed load, so a
load that stops half-way changes nothing they see, and one that ends replaces all its months together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import CURATED_COLUMNS, CURATED_SCHEMA, PARTITION_COLUMNS
from tarmac.sources.curated import read_curated, write_curated

LOADS_DDL = "year int, month int, turn int, load string"
#: Folder value that stands for NULL in partitioned datasets.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def current_loads(spark: SparkSession, path: str) -> list[Row]:
    """(year, month, turn, load): the load that holds each month; at most one row per calendar month."""
    loads = spark.read.schema(LOADS_DDL).parquet(f"{path}/loads")
    return loads.groupBy(*PARTITION_COLUMNS).agg(F.max("turn").alias("turn"), F.max_by("load", "turn").alias("load")).collect()


def write_load(fact: DataFrame, path: str, load: str) -> DataFrame:
    """Store the rows of a load, which no reader sees yet; returns the months it has."""
    location = f"{path}/rows/load={load}"
    write_curated(fact, location, "errorifexists")
    return read_curated(fact.sparkSession, location).select(*PARTITION_COLUMNS).distinct()


def replace_months(fact: DataFrame, path: str) -> None:
    """Replace the months that ``fact`` has rows of; one load at a time may write to a dataset."""
    spark, load = fact.sparkSession, uuid.uuid4().hex
    spark.createDataFrame([], LOADS_DDL).write.mode("append").parquet(f"{path}/loads")
    turn = 1 + max((r.turn for r in current_loads(spark, path)), default=0)
    months = write_load(fact, path, load).select(*PARTITION_COLUMNS, F.lit(turn).alias("turn"), F.lit(load).alias("load"))
    months.coalesce(1).write.mode("append").parquet(f"{path}/loads")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every month's latest load; only their folders are listed and read."""

    def folder(value: int | None) -> str:
        return NULL_FOLDER if value is None else str(value)

    folders = [
        f"{path}/rows/load={r.load}/year={folder(r.year)}/month={folder(r.month)}" for r in current_loads(spark, path)
    ]
    if not folders:
        return spark.createDataFrame([], CURATED_SCHEMA)
    return spark.read.schema(CURATED_SCHEMA).option("basePath", f"{path}/rows").parquet(*folders).select(*CURATED_COLUMNS)
