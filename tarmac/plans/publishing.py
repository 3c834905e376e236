"""Delivered files reach the curated table only if few enough of their lines are faulty."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.row_key import ROW_KEY, with_row_key
from tarmac.operators import cleanse, quality
from tarmac.operators.dimensions import broadcast_if_small
from tarmac.schema import RAW_COLUMNS
from tarmac.sources import curated as lake
from tarmac.sources.raw import normalize_column_names, union_by_name
from tarmac.workspace import compiled_methods


def judge_files(tables: Mapping[str, DataFrame], max_faulty_pct: float) -> DataFrame:
    """(source_file, lines, faulty, published) of each file, whatever tables its lines are in; NULL is a file of its own."""
    lines = []
    for table in tables.values():
        checked = quality.with_faults(normalize_column_names(table))
        lines.append(checked.select("source_file", F.coalesce("unreadable", "missing").isNotNull().alias("fault")))
    counts = reduce(DataFrame.union, lines).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("fault").alias("faulty")
    )
    limit = F.lit(str(max_faulty_pct)).cast("decimal(18,9)")
    return counts.withColumn("published", 100 * F.col("faulty") <= limit * F.col("lines"))


def publish_checked_files(
    spark: SparkSession, tables: Mapping[str, DataFrame], location: str, max_faulty_pct: float = 1
) -> DataFrame:
    """Curate the files with at most ``max_faulty_pct`` percent of faulty lines, and hold the others back.

    Under ``location``, ``published`` is the curated table, ``held/<table>`` has the raw rows of held files as
    they came, ``files`` the verdicts and ``keys`` the fingerprints of each file's distinct rows. One file's faults
    never hold back another. Returns per file its lines, its faulty lines, whether it is published, and how many
    distinct curated rows of its lines the table holds.
    """
    with compiled_methods(spark):
        judge_files(tables, max_faulty_pct).write.parquet(f"{location}/files")
    files = spark.read.parquet(f"{location}/files")
    verdicts = broadcast_if_small(files.select(F.col("source_file").alias("of_file"), "published"))

    def with_verdict(table: DataFrame) -> DataFrame:
        return table.join(verdicts, F.col("source_file").eqNullSafe(F.col("of_file"))).drop("of_file")

    for name, table in tables.items():
        with_verdict(table).where("NOT published").drop("published").write.parquet(f"{location}/held/{name}")

    lines = with_verdict(union_by_name(list(tables.values()), RAW_COLUMNS, ("source_file",)))
    published = cleanse.curate(lines.where("published"))
    lake.write_curated(published, f"{location}/published")

    # A published file's rows all stand in the table; a held file's do where a published one delivers them too.
    selected = cleanse.select_flight_columns(lines, keep=("source_file", "published"))
    rows = cleanse.comparable(cleanse.fill_nulls(cleanse.cast_types(selected)))
    compared = [c for c in rows.columns if c not in ("source_file", "published")]
    keyed = with_row_key(rows, compared).select("source_file", "published", *ROW_KEY)
    with compiled_methods(spark):
        keyed.groupBy("source_file", *ROW_KEY).agg(F.first("published").alias("published")).write.parquet(f"{location}/keys")
    keys = spark.read.parquet(f"{location}/keys")
    deliveries = keys.groupBy(*ROW_KEY).agg(F.max("published").alias("stored"), F.collect_list(F.struct("source_file")).alias("files"))
    stored = deliveries.where("stored").select(F.explode("files").alias("file")).groupBy("file.source_file").count()
    stored = stored.select(F.col("source_file").alias("of_file"), F.col("count").alias("table_rows"))
    return files.join(stored, F.col("source_file").eqNullSafe(F.col("of_file")), "left").select(
        "source_file", "lines", "faulty", "published", F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows")
    )
