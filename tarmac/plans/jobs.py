"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds the raw tables as Parquet datasets (``flight_records``,
``flight_archive``) and the ``carrier_names`` lookup.  Jobs over the curated
fact read the curated lake written once per session by ``etl.curated_lake``;
jobs over the raw feed read the raw tables directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import derive
from tarmac.operators import carryover, cleanse, connections, dimensions, explore, kpis, quality, reports
from tarmac.plans import etl, incremental, late_arrivals, publishing, quarantine, revisions, warehouse
from tarmac.schema import CURATED_COLUMNS, DEFAULT_YEAR, RAW_COLUMNS
from tarmac.sources import catalog, versions
from tarmac.sources import curated as lake
from tarmac.sources import raw as raw_source
from tarmac.workspace import new_location, shared_dir


# ---------------------------------------------------------------- curation stages


def read_raw_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw layouts as one string table of the 35 raw columns."""
    return raw_source.read_raw_by_name(spark, data_dir)


def cast_flight_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows renamed and cast; bad values are NULL."""
    return cleanse.cast_types(cleanse.select_flight_columns(read_raw_by_name(spark, data_dir)))


def fill_flight_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast rows with missing delay minutes and status flags set to 0."""
    return cleanse.prepare(read_raw_by_name(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.enrich(fill_flight_nulls(spark, data_dir))


def flight_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time, cancelled and diverted flags of each raw flight."""
    return _enriched(spark, data_dir).select(
        "arr_delay", "cancelled", "diverted", "is_on_time", "is_cancelled", "is_diverted"
    )


def delay_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay severity band of each raw flight."""
    return _enriched(spark, data_dir).select("cancelled", "arr_delay", "delay_category")


def primary_delay_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main delay cause of each raw flight."""
    return _enriched(spark, data_dir).select(
        "cancelled", "arr_delay", "carrier_delay", "weather_delay", "nas_delay",
        "security_delay", "late_aircraft_delay", "primary_delay_cause",
    )


def calendar_labels(spark: SparkSession, data_dir: str, week_start: str = "sunday") -> DataFrame:
    """Weekday name, weekend flag, month name and date key of each raw flight.

    ``week_start`` is the day that dayofweek 1 stands for, "sunday" or "monday".
    """
    return _enriched(spark, data_dir).select(
        "dayofweek",
        "month",
        "flight_date",
        derive.day_name("dayofweek", week_start).alias("day_name"),
        derive.is_weekend("dayofweek", week_start).alias("is_weekend"),
        "month_name",
        "date_key",
    )


def route_hour_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route label, scheduled departure hour and total cause minutes of each raw flight."""
    return _enriched(spark, data_dir).select(
        "origin", "dest", "scheduled_dep_time", "carrier_delay", "weather_delay", "nas_delay",
        "security_delay", "late_aircraft_delay", "route", "dep_hour", "total_delay_minutes",
    )


def curate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole ETL into a fresh location and return the stored curated rows."""
    out = new_location(spark, "curate-flights")
    etl.run_curation_job(spark, data_dir, out)
    return lake.read_curated(spark, out)


def read_curated_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The stored curated rows of one year, reading only that year's partitions."""
    return etl.curated_fact(spark, data_dir, year)


# ---------------------------------------------------------------- raw validation


def _raw_with_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_source.read_raw_by_name(spark, data_dir, extra=("source_file", "delivered_at"))


def rows_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rows_by_year(read_raw_by_name(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(read_raw_by_name(spark, data_dir))


def carriers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.carriers_by_year(read_raw_by_name(spark, data_dir))


def rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rows_by_month(read_raw_by_name(spark, data_dir))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_months(read_raw_by_name(spark, data_dir))


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparseable_values(read_raw_by_name(spark, data_dir))


def delivery_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delivery_by_month(_raw_with_delivery(spark, data_dir))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.revision_impact(_raw_with_delivery(spark, data_dir))


def late_file_kpi_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_file_kpi_shift(_raw_with_delivery(spark, data_dir))


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(zip(raw_source.RAW_TABLES, raw_source.read_raw_tables(spark, data_dir)))


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.infer_raw_schema(_raw_tables(spark, data_dir))


def raw_column_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_column_presence(spark, _raw_tables(spark, data_dir))


# ---------------------------------------------------------------- ETL audits


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    layouts = raw_source.read_raw_tables(spark, data_dir)
    enriched = _enriched(spark, data_dir)
    final = cleanse.drop_staging_columns(enriched)
    stages = {"selected": len(RAW_COLUMNS), "enriched": len(enriched.columns), "final": len(final.columns)}
    return quality.table_shape(spark, layouts, stages)


def null_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_fill_audit(cast_flight_types(spark, data_dir), cleanse.fill_nulls)


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_audit(read_raw_by_name(spark, data_dir), etl.curated_fact(spark, data_dir))


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_by_year(etl.curated_fact(spark, data_dir))


def cause_sum_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cause_sum_mismatch(etl.curated_fact(spark, data_dir))


# ---------------------------------------------------------------- one-year exploration


def carrier_on_time_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return explore.carrier_on_time(etl.curated_fact(spark, data_dir), year)


def delay_category_share_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return explore.delay_category_distribution(etl.curated_fact(spark, data_dir), year)


def delay_cause_breakdown_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return explore.delay_cause_breakdown(etl.curated_fact(spark, data_dir), year)


def busiest_routes_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return explore.busiest_routes(etl.curated_fact(spark, data_dir), year)


def carrier_avg_delay_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return explore.carrier_avg_delay(etl.curated_fact(spark, data_dir), year)


# ---------------------------------------------------------------- dimensions


def _dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_carrier(etl.curated_fact(spark, data_dir), raw_source.read_carrier_names(spark, data_dir))


def _carrier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names for aggregated rows.  Every code of an aggregate is observed in the fact, and
    the lookup's codes are unique, so the lookup names them exactly as dim_carrier would,
    without recomputing the dimension from the fact."""
    return raw_source.read_carrier_names(spark, data_dir)


def _dims(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored dimensions."""
    return {name: _stored(spark, data_dir, name).drop("load") for name in dimensions.DIMENSION_KEYS}


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_date(etl.warehouse_fact(spark, data_dir))


def dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dim_carrier(spark, data_dir)


def dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_airport(etl.curated_fact(spark, data_dir))


def destination_only_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.destination_only_airports(etl.curated_fact(spark, data_dir))


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dimension_counts(_dims(spark, data_dir))


def check_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.check_dimension_keys(_dims(spark, data_dir))


def fact_dimension_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.fact_dimension_orphans(etl.warehouse_fact(spark, data_dir), _dims(spark, data_dir))


def airport_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.airport_spelling_conflicts(etl.curated_fact(spark, data_dir))


# ---------------------------------------------------------------- KPI tables


def _stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A warehouse table built from ``data_dir``, building the warehouse first if needed."""
    _warehouse_of(spark, data_dir)
    return spark.table(catalog.qualified(catalog.DEFAULT_DATABASE, table))


def mv_daily_carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored KPI table: flights, punctuality, delays and cause minutes per day and carrier."""
    return _stored(spark, data_dir, "mv_daily_carrier_performance")


def mv_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored KPI table: traffic, delay, distance and punctuality per route text and year."""
    return _stored(spark, data_dir, "mv_route_performance")


def mv_monthly_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored KPI table: flights and cause minutes per month, carrier, cause and severity."""
    return _stored(spark, data_dir, "mv_monthly_delay_causes")


def mv_hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored KPI table: flights, delay and punctuality per weekday, hour and year."""
    return _stored(spark, data_dir, "mv_hourly_heatmap")


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {
        "mv_daily_carrier_performance": (mv_daily_carrier_performance(spark, data_dir), "total_flights"),
        "mv_route_performance": (mv_route_performance(spark, data_dir), "total_flights"),
        "mv_monthly_delay_causes": (mv_monthly_delay_causes(spark, data_dir), "flight_count"),
        "mv_hourly_heatmap": (mv_hourly_heatmap(spark, data_dir), "total_flights"),
    }
    return kpis.kpi_reconciliation(tables, etl.curated_fact(spark, data_dir))


# ---------------------------------------------------------------- dashboard datasets


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_summary(etl.warehouse_fact(spark, data_dir))


def monthly_on_time_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_on_time_yoy(etl.warehouse_fact(spark, data_dir))


def carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_ranking(etl.warehouse_fact(spark, data_dir), _carrier_names(spark, data_dir))


def weekday_pattern(spark: SparkSession, data_dir: str, week_start: str = "sunday") -> DataFrame:
    return reports.weekday_pattern(etl.warehouse_fact(spark, data_dir), week_start)


def cause_minutes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cause_minutes_by_carrier(etl.warehouse_fact(spark, data_dir))


def primary_cause_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.primary_cause_distribution(etl.warehouse_fact(spark, data_dir))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.severity_distribution(etl.warehouse_fact(spark, data_dir))


def monthly_cause_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_cause_trend(etl.warehouse_fact(spark, data_dir))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_summary(etl.warehouse_fact(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_heatmap(etl.warehouse_fact(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_routes(etl.warehouse_fact(spark, data_dir))


def on_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.on_time_by_state(etl.warehouse_fact(spark, data_dir))


def yearly_seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_seasonal_trend(etl.warehouse_fact(spark, data_dir))


def daypart_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daypart_delay(etl.warehouse_fact(spark, data_dir))


def route_volume_vs_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_volume_vs_delay(etl.warehouse_fact(spark, data_dir))


def carrier_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_year_scorecard(etl.warehouse_fact(spark, data_dir), _carrier_names(spark, data_dir))


# ---------------------------------------------------------------- warehouse


def _warehouse_location(spark: SparkSession, database: str = catalog.DEFAULT_DATABASE) -> str:
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/tarmac/{app}/warehouse/{database}.db"


# Which data folder the warehouse namespace was last built from, per session.
_BUILT: dict[tuple[str, str], tuple] = {}


def _source_state(spark: SparkSession, data_dir: str) -> tuple:
    """Names a data folder and what it holds now."""
    tables = (*raw_source.RAW_TABLES, raw_source.CARRIER_TABLE)
    return data_dir.rstrip("/"), raw_source.input_state(spark, data_dir, tables)


def _ensure_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    key = (spark.sparkContext.applicationId, catalog.DEFAULT_DATABASE)
    counts = warehouse.build_warehouse(
        spark,
        etl.curated_fact(spark, data_dir),
        raw_source.read_carrier_names(spark, data_dir),
        location=_warehouse_location(spark),
    )
    _BUILT[key] = _source_state(spark, data_dir)
    return counts


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and fill namespace 'analytics'; returns the stored row count per table."""
    return _ensure_warehouse(spark, data_dir)


def _warehouse_of(spark: SparkSession, data_dir: str) -> None:
    key = (spark.sparkContext.applicationId, catalog.DEFAULT_DATABASE)
    if _BUILT.get(key) != _source_state(spark, data_dir) or not catalog.table_exists(
        spark, catalog.DEFAULT_DATABASE, catalog.FACT_TABLE
    ):
        _ensure_warehouse(spark, data_dir)


UPDATE_CUTOFF = "2024-01-01 00:00:00+00:00"


def update_warehouse(spark: SparkSession, data_dir: str, cutoff: str = UPDATE_CUTOFF) -> DataFrame:
    """Build a warehouse from rows delivered up to ``cutoff``, then add the later ones; what the second load did."""
    database, raw, names = "analytics_updated", _raw_with_delivery(spark, data_dir), raw_source.read_carrier_names(spark, data_dir)
    deliveries = []
    for rows in (incremental.delivered_until(raw, cutoff), incremental.delivered_after(raw, cutoff)):
        location = new_location(spark, "delivery")
        lake.write_curated(cleanse.curate(rows), location)
        deliveries.append(lake.read_curated(spark, location))
    warehouse.build_warehouse(spark, deliveries[0], names, database, _warehouse_location(spark, database))
    return warehouse.update_warehouse(spark, deliveries[1], names, warehouse.FIRST_LOAD + 1, database)


def load_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated rows into analytics.fact_flights and count the stored rows per year."""
    key = (spark.sparkContext.applicationId, catalog.DEFAULT_DATABASE)
    fact = warehouse.load_fact(spark, etl.curated_fact(spark, data_dir), location=_warehouse_location(spark))
    if _BUILT.get(key) != _source_state(spark, data_dir):
        # The dimensions and KPI tables now describe another fact.
        _BUILT.pop(key, None)
    return warehouse.verify_load(fact)


def list_warehouse_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables of namespace 'analytics' after the build, by type then name."""
    _warehouse_of(spark, data_dir)
    return catalog.list_objects(spark, catalog.DEFAULT_DATABASE)


def cluster_fact_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact stored bucketed by carrier and sorted by date and origin, read back."""
    _warehouse_of(spark, data_dir)
    return spark.table(catalog.qualified(catalog.DEFAULT_DATABASE, catalog.FACT_TABLE)).select(
        *CURATED_COLUMNS
    )


# ---------------------------------------------------------------- incremental reload

DEFAULT_CUTOFF = "2024-07-01 00:00:00+00:00"


def incremental_month_reload(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Curate rows delivered up to ``cutoff``, then rebuild the months later rows touch."""
    path = new_location(spark, "incremental")
    incremental.incremental_reload(_raw_with_delivery(spark, data_dir), cutoff, path)
    return versions.read_current(spark, path)


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store accepted and quarantined raw rows apart; returns the quarantined ones with their faults."""
    validated = quarantine.store_validated(spark, _raw_tables(spark, data_dir), new_location(spark, "validated"))
    return quarantine.quarantined_rows(validated)


def merge_flight_revisions(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Current line of each flight: store lines delivered up to ``cutoff``, then merge the later ones."""
    lines = _raw_tables(spark, data_dir)["flight_records"]
    later = F.coalesce(F.col("delivered_at") > F.to_timestamp(F.lit(cutoff)), F.lit(False))
    location = new_location(spark, "revisions")
    revisions.merge_delivery(spark, lines.where(~later), location)
    return revisions.merge_delivery(spark, lines.where(later), location)


# ---------------------------------------------------------------- further dashboard datasets


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_reasons(etl.warehouse_fact(spark, data_dir))


def diversion_rate_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.diversion_rate_by_route(etl.warehouse_fact(spark, data_dir))


def origin_hour_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.origin_hour_departure_delay(etl.warehouse_fact(spark, data_dir))


def delay_carryover_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a flight leaves late after its aircraft arrived late on the flight before, per carrier."""
    raw = raw_source.read_raw_by_name(spark, data_dir, tables=("flight_records",), extra=("tail_number",))
    return carryover.delay_carryover(cleanse.cast_types(cleanse.select_flight_columns(raw, keep=("tail_number",))))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections.missed_connections(etl.curated_fact(spark, data_dir))


def block_time_plan(spark: SparkSession, data_dir: str, percent: int = 80) -> DataFrame:
    return connections.block_time_plan(etl.curated_fact(spark, data_dir), percent)


def publish_checked_files(spark: SparkSession, data_dir: str, max_faulty_pct: float = 1) -> DataFrame:
    """Files whose lines are in order reach a published table; what became of each file."""
    return publishing.publish_checked_files(spark, _raw_tables(spark, data_dir), new_location(spark, "checked"), max_faulty_pct)


def predict_late_arrivals(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01") -> DataFrame:
    """Train and store a model on the flights before ``cutoff``, then score the later ones with it."""
    fact, location = etl.curated_fact(spark, data_dir), new_location(spark, "late-arrivals")
    late_arrivals.train(fact, cutoff, location)
    return late_arrivals.score(fact, cutoff, location)
