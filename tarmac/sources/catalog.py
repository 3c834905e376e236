"""Warehouse tables in the Spark catalog: namespace, DDL, loads by name, listings.

Tables are Parquet data-source tables.  The fact declares the layout the
dashboards read it by: bucketed by ``carrier_code`` and sorted within buckets
by ``date_key, origin``, so carrier-level work can skip a shuffle and date or
airport filters skip row groups by their min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import CURATED_FIELDS, DIM_AIRPORT_DDL, DIM_CARRIER_DDL, DIM_DATE_DDL, ddl_of
from tarmac.workspace import new_location, session_setting

DEFAULT_DATABASE = "analytics"
FACT_TABLE = "fact_flights"
# Buckets of the fact table by carrier code.  One carrier's rows always share a
# bucket, so this bounds parallelism of bucketed reads per carrier; readers that
# do not group by carrier get ordinary file splits (automatic bucketed-scan choice).
DEFAULT_BUCKETS = 16

# The fact's stored columns without the two calendar columns added after loading.
FACT_BASE_FIELDS = tuple(f for f in CURATED_FIELDS if f[0] not in ("year", "month"))
FACT_ADDED_FIELDS = (("year", "int"), ("month", "int"))
#: Which load brought a row.  The fact also holds a fingerprint of each curated row, by which later
#: loads tell what is stored already without reading whole rows.
LOAD_FIELDS = (("load", "int"),)
ROW_KEY_FIELDS = (("row_key", "bigint"), ("row_check", "bigint"))
DIMENSION_DDL = {"dim_date": DIM_DATE_DDL, "dim_carrier": DIM_CARRIER_DDL, "dim_airport": DIM_AIRPORT_DDL}


def file_split_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Plan the actions run inside with bucketed tables read in ordinary file splits.

    An aggregate keyed by the bucket column (or by keys that include it) is
    otherwise planned on a bucketed scan without a shuffle, one task per
    bucket: a carrier holding a third of all rows would be aggregated by one
    task.  Read in splits, the aggregate combines map-side first and shuffles
    only partial rows.  The session setting is restored on leaving.
    """
    return session_setting(spark, "spark.sql.sources.bucketing.enabled", "false")


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_namespace(spark: SparkSession, database: str = DEFAULT_DATABASE, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, optionally at a shared location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def add_columns(spark: SparkSession, database: str, table: str, fields: Sequence[tuple[str, str]]) -> None:
    """Add the columns a table lacks (``ALTER TABLE ... ADD COLUMNS``); existing ones are kept."""
    have = {c.lower() for c in spark.table(qualified(database, table)).columns}
    missing = [(n, t) for n, t in fields if n.lower() not in have]
    if missing:
        spark.sql(f"ALTER TABLE {qualified(database, table)} ADD COLUMNS ({ddl_of(tuple(missing))})")


def create_star_schema(
    spark: SparkSession,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Create the namespace, the three dimensions and the fact, each only if absent.

    The fact is created with its loaded columns, then widened with ``year`` and
    ``month``, which are set from ``flight_date`` when loading.  All four tables
    also tell which load brought each row.
    """
    create_namespace(spark, database, location)
    for name, ddl in DIMENSION_DDL.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, name)} ({ddl}) USING parquet")
        add_columns(spark, database, name, LOAD_FIELDS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(database, FACT_TABLE)} ({ddl_of(FACT_BASE_FIELDS)}) "
        f"USING parquet CLUSTERED BY (carrier_code) SORTED BY (date_key, origin) INTO {int(buckets)} BUCKETS"
    )
    add_columns(spark, database, FACT_TABLE, FACT_ADDED_FIELDS + LOAD_FIELDS + ROW_KEY_FIELDS)


def _by_name(df: DataFrame, spark: SparkSession, database: str, table: str) -> DataFrame:
    """``df`` with a table's columns, matched by name, in the table's order."""
    target = spark.table(qualified(database, table)).columns
    have = {c.lower(): c for c in df.columns}
    missing = [c for c in target if c.lower() not in have]
    if missing:
        raise ValueError(f"{table}: input lacks columns {missing}")
    return df.select(*[F.col(have[c.lower()]).alias(c) for c in target])


def overwrite_by_name(df: DataFrame, spark: SparkSession, database: str, table: str) -> None:
    """Replace a table's rows with ``df``, matching columns by name, never by position.

    The rows go to a new folder to which the table then points, so a DataFrame that was
    opened on the earlier rows can still be read.
    """
    rows = _by_name(df, spark, database, table)
    spark.sql(f"ALTER TABLE {qualified(database, table)} SET LOCATION '{new_location(spark, table)}'")
    rows.write.insertInto(qualified(database, table), overwrite=True)


def append_rows(df: DataFrame, spark: SparkSession, database: str, table: str) -> None:
    """Insert ``df``'s rows into a table, matching columns by name.

    Appending twice stores the rows twice; ``append_missing`` can be repeated.
    """
    _by_name(df, spark, database, table).write.insertInto(qualified(database, table), overwrite=False)


def append_missing(
    df: DataFrame, spark: SparkSession, database: str, table: str, keys: Sequence[str], within: Column | None = None
) -> None:
    """Insert those of ``df``'s rows whose ``keys``, which are never NULL, the table doesn't hold yet.

    Only the table's key columns are read, and of its rows only those ``within`` lets through, so a repeated or
    resumed call adds just what is missing.
    """
    stored = spark.table(qualified(database, table))
    held = (stored if within is None else stored.where(within)).select(*keys)
    append_rows(df.join(held, list(keys), "left_anti"), spark, database, table)


def materialize(df: DataFrame, spark: SparkSession, database: str, table: str) -> None:
    """Store an aggregate under a name, replacing any earlier contents, in a new folder."""
    df.write.mode("overwrite").format("parquet").option("path", new_location(spark, table)).saveAsTable(qualified(database, table))


def list_objects(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """``table_schema, table_name, table_type`` of the namespace, by type then name."""
    rows = [
        (database, t.name, t.tableType)
        for t in spark.catalog.listTables(database)
        if not t.isTemporary
    ]
    df = spark.createDataFrame(rows, "table_schema string, table_name string, table_type string")
    return df.orderBy("table_type", "table_name")


FINISHED_LOAD = "tarmac.finished_load"


def finished_load(spark: SparkSession, database: str) -> int:
    """Number of the last load that brought all tables up to date; 0 while the first one is under way."""
    found = spark.sql(f"SHOW TBLPROPERTIES {qualified(database, FACT_TABLE)}").where(F.col("key") == FINISHED_LOAD).first()
    return int(found.value) if found else 0


def set_finished_load(spark: SparkSession, database: str, load: int) -> None:
    spark.sql(f"ALTER TABLE {qualified(database, FACT_TABLE)} SET TBLPROPERTIES ('{FINISHED_LOAD}' = '{int(load)}')")
