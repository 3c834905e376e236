"""The ETL job: raw flight layouts -> curated Parquet, with its audit report.

One pass: the raw scans, casts, fills, derived columns and the deduplicating
aggregate run as one Spark job that ends in the partitioned write; the audit
counts ride along as observed metrics instead of extra actions.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession

from tarmac.operators import cleanse
from tarmac.sources import curated as lake
from tarmac.sources import raw as raw_source
from tarmac.sources.csv_feed import file_layouts, read_csv_feed
from tarmac.schema import CURATED_COLUMNS, RAW_COLUMNS
from tarmac.workspace import new_location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurationReport:
    """What the ETL saw: row counts and column counts at each stage."""

    raw_rows: int
    raw_columns: int
    selected_columns: int
    enriched_columns: int
    final_columns: int
    carrier_delay_null_before: int
    carrier_delay_null_after: int
    rows_before_dedup: int
    rows_after_dedup: int

    @property
    def duplicates_removed(self) -> int:
        return self.rows_before_dedup - self.rows_after_dedup

    def as_dict(self) -> dict[str, int]:
        return asdict(self) | {"duplicates_removed": self.duplicates_removed}


def distinct_raw_columns(layouts: Sequence[DataFrame]) -> list[str]:
    """Normalized column names across all layouts, in first-seen order."""
    seen: dict[str, None] = {}
    for df in layouts:
        for c in df.columns:
            seen.setdefault(raw_source.normalize_name(c), None)
    return list(seen)


# The derived columns added by ``cleanse.enrich``.
_DERIVED = (
    "is_on_time", "is_cancelled", "is_diverted", "delay_category", "primary_delay_cause",
    "day_name", "is_weekend", "dep_hour", "route", "total_delay_minutes", "date_key", "month_name",
)


def observed(observation: Observation) -> dict[str, int]:
    """Metrics of one stage; none when Spark left the stage out because it has no rows."""
    try:
        return observation.get
    except Py4JJavaError:
        return {}


def run_curation(layouts: Sequence[DataFrame], output_path: str, rows: int | None = None) -> CurationReport:
    """Curate the raw layouts into ``output_path`` (replacing it) and report the audit counts.

    ``rows`` is about their number of rows; without it they are counted first.
    """
    raw = raw_source.union_by_name(layouts)
    fact, obs = cleanse.curate_observed(raw, rows)
    lake.write_curated(fact, output_path)
    m_raw, m_fill, m_filled, m_dedup = (observed(obs[k]) for k in ("raw", "fill", "filled", "dedup"))
    report = CurationReport(
        raw_rows=int(m_raw.get("raw_rows", 0)),
        raw_columns=len(distinct_raw_columns(layouts)),
        selected_columns=len(RAW_COLUMNS),
        enriched_columns=len(RAW_COLUMNS) + 1 + len(_DERIVED),
        final_columns=len(CURATED_COLUMNS),
        carrier_delay_null_before=int(m_fill.get("null_before", 0)),
        carrier_delay_null_after=int(m_filled.get("null_after", 0)),
        rows_before_dedup=int(m_filled.get("rows_before", 0)),
        rows_after_dedup=int(m_dedup.get("rows_after", 0)),
    )
    log.info("curation of %s finished: %s", output_path, report.as_dict())
    return report


def run_curation_job(spark: SparkSession, data_dir: str, output_path: str) -> CurationReport:
    """The ETL as one job taking an input folder (raw tables) and an output location."""
    return run_curation(raw_source.read_raw_tables(spark, data_dir), output_path)


def curate_csv_files(spark: SparkSession, input_path: str, output_path: str) -> CurationReport:
    """The ETL from folders of raw CSV files, whatever their column orders, to an output location."""
    found = file_layouts(spark, input_path)
    return run_curation([read_csv_feed(spark, input_path, found=found)], output_path, sum(layout.lines for layout in found))


# Curated lakes written in this process: (application id, data folder, state of its files) -> location.
_LAKES: dict[tuple, str] = {}


def curated_lake(spark: SparkSession, data_dir: str) -> str:
    """Location of the curated fact for ``data_dir``, curating it once per session and delivery.

    Analytic queries read the stored curated Parquet, as a lake query engine
    would, so they get column pruning and year/month partition pruning instead
    of re-running the ETL.  The location is a fresh folder in the shared
    checkpoint area.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), raw_source.input_state(spark, data_dir))
    path = _LAKES.get(key)
    if path is None:
        path = new_location(spark, "curated")
        run_curation_job(spark, data_dir, path)
        _LAKES[key] = path
    return path


def curated_fact(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """The curated fact of ``data_dir`` (year and month as delivered by the feed)."""
    return lake.read_curated(spark, curated_lake(spark, data_dir), year)


def warehouse_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact: the curated rows with year and month taken from flight_date."""
    return cleanse.with_flight_date_calendar(curated_fact(spark, data_dir))
