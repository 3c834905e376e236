"""The curated lake: Parquet partitioned by ``year`` and ``month``.

Curated rows come from ``cleanse.curate`` dealt out by month and slices of a month, so each
task writes a few files, a busy month is written by several tasks, and no shuffle is needed.
Within a file, flights of a carrier and day stand together, which makes the files smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import CURATED_SCHEMA, PARTITION_COLUMNS
from tarmac.workspace import compiled_methods, small_tasks


def write_curated(fact: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace (or append to) the curated Parquet dataset at ``path``."""
    with compiled_methods(fact.sparkSession), small_tasks(fact.sparkSession):
        rows = fact.sortWithinPartitions(*PARTITION_COLUMNS, "carrier_code", "flight_date", "origin", "dest")
        rows.write.mode(mode).partitionBy(*PARTITION_COLUMNS).parquet(path)


def overwrite_partitions(fact: DataFrame, path: str) -> None:
    """Replace only the (year, month) partitions present in ``fact``; others stay untouched.

    Dynamic partition overwrite stages the new files and swaps each touched
    partition folder in at commit, so a failed run leaves the old partitions in
    place and a rerun produces the same table.
    """
    (
        fact.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_curated(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Scan the curated dataset, optionally one year only (pruned to that year's folders)."""
    df = spark.read.schema(CURATED_SCHEMA).parquet(path)
    if year is not None:
        df = df.where(F.col("year") == F.lit(int(year)))
    return df
