"""Split the raw feed into accepted rows and quarantined rows before the ETL reads it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.operators import quality
from tarmac.sources.raw import normalize_column_names
from tarmac.workspace import compiled_methods, session_setting

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def store_validated(spark: SparkSession, tables: Mapping[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Store every raw row with its faults under ``location``, in a folder per table and status.

    One pass over each table; a task keeps a file per status open instead of sorting its rows by
    status.  Raw values are stored unchanged, repeated rows included.  The returned tables have a
    ``status`` column; a filter on it reads only that status' folder.
    """
    found = {}
    for name, table in tables.items():
        checked = quality.with_faults(normalize_column_names(table))
        status = F.when(F.coalesce("unreadable", "missing").isNull(), ACCEPTED).otherwise(QUARANTINED)
        path = f"{location}/{name}"
        with compiled_methods(spark), session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
            checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(path)
        found[name] = spark.read.schema(checked.schema.add("status", StringType())).parquet(path)
    return found


def quarantined_rows(validated: Mapping[str, DataFrame]) -> DataFrame:
    """One row per quarantined raw row: its table, file, delivery time and faults."""
    out = None
    for name, table in validated.items():
        part = table.where(F.col("status") == QUARANTINED).select(
            F.lit(name).alias("table_name"), "source_file", "delivered_at", "unreadable", "missing"
        )
        out = part if out is None else out.unionByName(part)
    return out
