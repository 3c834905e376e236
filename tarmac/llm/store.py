"""Intermediate tables of a job, written to the session's shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarmac.workspace import new_location


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared checkpoint folder.

    Later reads survive lost executors, start from a short plan, and know the table's size, so
    Spark broadcasts it only where it is small.
    """
    path = new_location(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
