"""Warehouse build and update: star schema, fact, dimensions and KPI tables.

Order matters and is kept: the fact is loaded and its ``year``/``month`` set
from ``flight_date`` before ``dim_date`` reads them; origin airports are
collected before destination-only ones.  Every table is rebuilt by overwrite,
so running the build twice leaves the same tables (never doubled rows).
Dimensions and KPI tables are computed from the stored fact table, as a
warehouse would, and each is one pass over the columns it needs.

Further deliveries are added by ``update_warehouse`` as numbered loads.  A load
appends to the fact and the dimensions what they lack, adds the sums of its own
rows to the stored KPI sums and derives the KPI tables from them, so earlier
rows are neither rewritten nor aggregated again.  Every step can be repeated: after a stop, run
the same load again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.row_key import ROW_KEY, with_row_key
from tarmac.operators import cleanse, dimensions, kpis
from tarmac.operators.dimensions import DIMENSION_KEYS
from tarmac.operators.kpis import KPI_TABLES
from tarmac.sources import catalog
from tarmac.sources.catalog import DEFAULT_BUCKETS, DEFAULT_DATABASE, FACT_TABLE, qualified
from tarmac.workspace import compiled_methods, session_setting

WAREHOUSE_TABLES = (FACT_TABLE, "dim_date", "dim_carrier", "dim_airport", *KPI_TABLES)
FIRST_LOAD = 1
# Curated Parquet that one task reads and sorts into the fact's buckets: under a million flights.
SORTED_BYTES = "24m"


def backfill_year_month(fact: DataFrame) -> DataFrame:
    """Set ``year`` and ``month`` of every row from ``flight_date`` (NULL when it is NULL)."""
    return cleanse.with_flight_date_calendar(fact)


def fact_rows(curated: DataFrame, load: int) -> DataFrame:
    """Curated rows as the fact stores them."""
    # The fingerprint covers the feed's own year and month, by which curated rows may differ.
    return backfill_year_month(with_row_key(curated)).withColumn("load", F.lit(load))


def load_fact(
    spark: SparkSession,
    curated: DataFrame,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Load curated rows into the fact table by column name, replacing earlier contents.

    Each task puts the rows it reads into the buckets itself, so no row is shuffled. It reads so few
    that it can sort them in memory.
    """
    catalog.create_star_schema(spark, database, location, buckets)
    catalog.set_finished_load(spark, database, 0)
    large = session_setting(spark, "spark.sql.files.maxPartitionBytes", SORTED_BYTES)
    # Small files are read together, or each task would add as many small files to the buckets.
    small = session_setting(spark, "spark.sql.files.openCostInBytes", "64k")
    with compiled_methods(spark), large, small:
        catalog.overwrite_by_name(fact_rows(curated, FIRST_LOAD), spark, database, FACT_TABLE)
    return spark.table(qualified(database, FACT_TABLE))


def verify_load(fact: DataFrame) -> DataFrame:
    """Rows per year of the loaded fact, by year."""
    return fact.groupBy("year").agg(F.count(F.lit(1)).alias("flights")).orderBy(F.asc_nulls_last("year"))


def dimensions_of(fact: DataFrame, carrier_names: DataFrame) -> dict[str, DataFrame]:
    """dim_date (sorted by date key), dim_carrier and dim_airport of some fact rows."""
    return {
        "dim_date": dimensions.dim_date(fact).orderBy("date_key"),
        "dim_carrier": dimensions.dim_carrier(fact, carrier_names),
        "dim_airport": dimensions.dim_airport(fact),
    }


def build_dimensions(
    spark: SparkSession, fact: DataFrame, carrier_names: DataFrame, database: str = DEFAULT_DATABASE
) -> None:
    """Store the dimensions of the loaded fact."""
    for name, rows in dimensions_of(fact, carrier_names).items():
        catalog.overwrite_by_name(rows.withColumn("load", F.lit(FIRST_LOAD)), spark, database, name)


def sums_database(database: str) -> str:
    """Namespace of the sums that a warehouse's KPI tables are derived from."""
    return f"{database}_sums"


def build_kpi_tables(spark: SparkSession, fact: DataFrame, database: str = DEFAULT_DATABASE, load: int = FIRST_LOAD) -> None:
    """Store the four KPI tables from ``fact``, the rows of a load, and the sums of the load before.

    The sums after each load are a table of their own that is never changed, so a load can be repeated.
    Besides each group's flights they count those that the load added.
    """
    sums_in = sums_database(database)
    catalog.create_namespace(spark, sums_in)
    dim_carrier = spark.table(qualified(database, "dim_carrier"))
    for name, kpi in KPI_TABLES.items():
        sums = kpi.sums(fact).withColumn("flights_added", F.col(kpi.flights))
        if load > FIRST_LOAD:
            before = spark.table(qualified(sums_in, f"{name}_{load - 1}")).withColumn("flights_added", F.lit(0).cast("bigint"))
            sums = kpis.add_sums(before, sums, kpi.keys)
        catalog.materialize(sums, spark, sums_in, f"{name}_{load}")
        stored = spark.table(qualified(sums_in, f"{name}_{load}"))
        catalog.materialize(kpi.table(stored, dim_carrier), spark, database, name)


def table_counts(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """``table_name, row_count`` of every warehouse table."""
    out = None
    for name in WAREHOUSE_TABLES:
        part = spark.table(qualified(database, name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def build_warehouse(
    spark: SparkSession,
    curated: DataFrame,
    carrier_names: DataFrame,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Create, load and populate the whole warehouse; returns the stored row count per table."""
    load_fact(spark, curated, database, location, buckets)
    # Dimensions and KPI tables aggregate by carrier among other keys; read the
    # fact in splits so that a large carrier is not aggregated by one task.
    with catalog.file_split_reads(spark):
        fact = spark.table(qualified(database, FACT_TABLE))
        build_dimensions(spark, fact, carrier_names, database)
        build_kpi_tables(spark, fact, database)
    catalog.set_finished_load(spark, database, FIRST_LOAD)
    return table_counts(spark, database)


def on_days_of_months(months: list[tuple[int | None, int | None]]) -> Column:
    """Whether a fact row's date is in one of the months, in a form that prunes the sorted files."""
    found = F.lit(False)
    for year, month in months:
        if year is None:
            found = found | F.col("date_key").isNull()
        else:
            first = year * 10000 + month * 100
            found = found | F.col("date_key").between(first + 1, first + 31)
    return found


def update_warehouse(
    spark: SparkSession,
    curated: DataFrame,
    carrier_names: DataFrame,
    load: int,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Bring a built warehouse up to date with the curated rows of a further delivery.

    ``curated`` is read more than once, so it should be stored; its rows are distinct.  Rows that the fact holds
    already are passed over.  Loads are numbered from 2 on, the build being 1, and done one after the other.  A load
    that stopped half-way is completed by running it again; a finished one changes nothing.  Returns
    ``load_report`` of the load.
    """
    finished = catalog.finished_load(spark, database)
    if not 1 < load <= finished + 1:
        raise ValueError(f"load {load} can't follow load {finished}")
    if load > finished:
        months = [tuple(r) for r in curated.select(F.year("flight_date"), F.month("flight_date")).distinct().collect()]
        catalog.append_missing(fact_rows(curated, load), spark, database, FACT_TABLE, ROW_KEY, on_days_of_months(months))
        with catalog.file_split_reads(spark):
            # Only files of this load hold such rows; the others are skipped by their statistics.
            added = spark.table(qualified(database, FACT_TABLE)).where(F.col("load") == load)
            for name, rows in dimensions_of(added, carrier_names).items():
                # One file per dimension: either all new members are stored or none.
                members = rows.withColumn("load", F.lit(load)).coalesce(1)
                catalog.append_missing(members, spark, database, name, [DIMENSION_KEYS[name]])
            build_kpi_tables(spark, added, database, load)
        catalog.set_finished_load(spark, database, load)
    return load_report(spark, load, database)


def load_report(spark: SparkSession, load: int, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Per table: rows before a load, rows it added, stored KPI rows whose flights it raised, rows after it."""
    parts = []
    for name in WAREHOUSE_TABLES:
        if name in KPI_TABLES:
            rows = spark.table(qualified(sums_database(database), f"{name}_{load}"))
            flights, added = F.col(KPI_TABLES[name].flights), F.col("flights_added")
            new, changed = flights == added, (added > 0) & (flights > added)
        else:
            rows = spark.table(qualified(database, name)).where(F.col("load") <= load)
            new, changed = F.col("load") == load, F.lit(False)
        counts = rows.agg(
            F.count_if(~new).alias("rows_before"),
            F.count_if(new).alias("rows_added"),
            F.count_if(changed).alias("rows_changed"),
            F.count(F.lit(1)).alias("rows_after"),
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
