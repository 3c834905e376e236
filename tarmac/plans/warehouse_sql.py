"""Reference SQL (DuckDB dialect) for the warehouse build, fact load and incremental reload."""

from __future__ import annotations

from tarmac.operators.cleanse_sql import (
    ENRICHED_SELECT,
    RAW_WITH_DELIVERY_SQL,
    filled_select,
    typed_select,
    with_curated,
)
from tarmac.operators.dimensions_sql import (
    DIM_AIRPORT,
    DIM_AIRPORT_SELECT,
    DIM_CARRIER,
    DIM_CARRIER_SELECT,
    DIM_DATE,
    DIM_DATE_SELECT,
)
from tarmac.operators.kpis import KPI_TABLES
from tarmac.operators.kpis_sql import (
    MV_DAILY_CARRIER_PERFORMANCE,
    MV_HOURLY_HEATMAP,
    MV_MONTHLY_DELAY_CAUSES,
    MV_ROUTE_PERFORMANCE,
)
from tarmac.schema import CURATED_COLUMNS

LOAD_FACT_TABLE = with_curated("SELECT year, CAST(count(*) AS BIGINT) AS flights FROM wfact GROUP BY year")

CLUSTER_FACT_BY_CARRIER = with_curated("SELECT * FROM wfact")

INCREMENTAL_MONTH_RELOAD = with_curated("SELECT * FROM fact")

BUILD_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in (
        ("fact_flights", with_curated("SELECT * FROM wfact")),
        ("dim_date", DIM_DATE),
        ("dim_carrier", DIM_CARRIER),
        ("dim_airport", DIM_AIRPORT),
        ("mv_daily_carrier_performance", MV_DAILY_CARRIER_PERFORMANCE),
        ("mv_route_performance", MV_ROUTE_PERFORMANCE),
        ("mv_monthly_delay_causes", MV_MONTHLY_DELAY_CAUSES),
        ("mv_hourly_heatmap", MV_HOURLY_HEATMAP),
    )
)


_COLUMNS = ", ".join(CURATED_COLUMNS)
#: Every curated row, and whether the rows delivered up to the cutoff give it too.
_DELIVERED = (
    f"WITH raw AS ({RAW_WITH_DELIVERY_SQL}), typed AS ({typed_select(extra=('delivered_at',))}), "
    f"filled AS ({filled_select(extra=('delivered_at',))}), enriched AS ({ENRICHED_SELECT}), "
    f"everything AS (SELECT {_COLUMNS}, bool_or(delivered_at <= TIMESTAMP '2024-01-01 00:00:00') AS early "
    f"FROM enriched GROUP BY {_COLUMNS}), "
    "dated AS (SELECT * REPLACE (CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month) "
    "FROM everything) "
)


def _dimension_update(name: str, key: str, select: str) -> str:
    """Members of the early rows, and those of all rows whose key no early member has."""
    early = f"(WITH fact AS (SELECT * FROM everything WHERE early), wfact AS (SELECT * FROM dated WHERE early) {select})"
    later = f"(WITH fact AS (SELECT * FROM everything), wfact AS (SELECT * FROM dated) {select})"
    counts = f"(SELECT count(*) FROM {early}) AS b, (SELECT count(*) FROM {later} WHERE {key} NOT IN (SELECT {key} FROM {early})) AS a"
    return f"SELECT '{name}' AS t, b, a, 0 AS c FROM (SELECT {counts})"


def _kpi_update(name: str, keys: tuple[str, ...]) -> str:
    groups = f"SELECT count(*) AS n, count_if(early) AS e FROM dated GROUP BY {', '.join(keys)}"
    return f"SELECT '{name}', count_if(e > 0), count_if(e = 0), count_if(e > 0 AND n > e) FROM ({groups})"


UPDATE_WAREHOUSE = (
    _DELIVERED
    + "SELECT t AS table_name, CAST(b AS BIGINT) AS rows_before, CAST(a AS BIGINT) AS rows_added, "
    "CAST(c AS BIGINT) AS rows_changed, CAST(b + a AS BIGINT) AS rows_after FROM ("
    + " UNION ALL ".join(
        [
            "SELECT 'fact_flights' AS t, count_if(early) AS b, count_if(NOT early) AS a, 0 AS c FROM everything",
            _dimension_update("dim_date", "date_key", DIM_DATE_SELECT),
            _dimension_update("dim_carrier", "carrier_code", DIM_CARRIER_SELECT),
            _dimension_update("dim_airport", "airport_code", DIM_AIRPORT_SELECT),
            *(_kpi_update(name, kpi.keys) for name, kpi in KPI_TABLES.items()),
        ]
    )
    + ")"
)
