"""Reference SQL (DuckDB dialect) for the dimensions and their checks."""

from __future__ import annotations

from tarmac.operators.cleanse_sql import with_curated

DIM_DATE_SELECT = (
    "SELECT DISTINCT date_key, flight_date AS full_date, CAST(year AS SMALLINT) AS year, "
    "CAST(quarter AS SMALLINT) AS quarter, CAST(month AS SMALLINT) AS month, month_name, "
    "CAST(dayofmonth AS SMALLINT) AS day_of_month, CAST(dayofweek AS SMALLINT) AS day_of_week, "
    "day_name, is_weekend, CAST(weekofyear(flight_date) AS SMALLINT) AS week_of_year "
    "FROM wfact WHERE date_key IS NOT NULL"
)
DIM_CARRIER_SELECT = (
    "SELECT c.carrier_code, n.carrier_name FROM (SELECT DISTINCT carrier_code FROM fact "
    "WHERE carrier_code IS NOT NULL) c LEFT JOIN carrier_names n ON c.carrier_code = n.carrier_code"
)
_ORIGINS = (
    "SELECT DISTINCT origin AS airport_code, CAST(NULL AS VARCHAR) AS airport_name, "
    "split_part(origin_city, ', ', 1) AS city, origin_state AS state FROM fact WHERE origin IS NOT NULL"
)
_DEST_ONLY = (
    "SELECT DISTINCT dest AS airport_code, CAST(NULL AS VARCHAR) AS airport_name, "
    "split_part(dest_city, ', ', 1) AS city, dest_state AS state FROM fact WHERE dest IS NOT NULL "
    "AND dest NOT IN (SELECT origin FROM fact WHERE origin IS NOT NULL)"
)
DIM_AIRPORT_SELECT = f"{_ORIGINS} UNION ALL {_DEST_ONLY}"
_DIMS = f", dim_date AS ({DIM_DATE_SELECT}), dim_carrier AS ({DIM_CARRIER_SELECT}), dim_airport AS ({DIM_AIRPORT_SELECT}) "


def _with_dims(select: str) -> str:
    return with_curated("SELECT 1").replace(" SELECT 1", _DIMS + select)


DIM_DATE = with_curated(DIM_DATE_SELECT)
DIM_CARRIER = with_curated(DIM_CARRIER_SELECT)
DIM_AIRPORT = with_curated(DIM_AIRPORT_SELECT)
DESTINATION_ONLY_AIRPORTS = with_curated(_DEST_ONLY)

DIMENSION_COUNTS = _with_dims(
    "SELECT 'dim_date' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM dim_date UNION ALL "
    "SELECT 'dim_carrier', CAST(count(*) AS BIGINT) FROM dim_carrier UNION ALL "
    "SELECT 'dim_airport', CAST(count(*) AS BIGINT) FROM dim_airport"
)


def _check(name: str, key: str, required: tuple[str, ...], widths: dict[str, int]) -> str:
    req = " OR ".join(f"{c} IS NULL" for c in required) or "false"
    long_ = " OR ".join(f"coalesce(length({c}) > {w}, false)" for c, w in widths.items()) or "false"
    return (
        f"SELECT '{name}' AS tbl, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST((SELECT count(*) FROM (SELECT {key} FROM {name} WHERE {key} IS NOT NULL "
        f"GROUP BY {key} HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys, "
        f"CAST(count_if({key} IS NULL) AS BIGINT) AS null_keys, "
        f"CAST(count_if({req}) AS BIGINT) AS null_required, "
        f"CAST(count_if({long_}) AS BIGINT) AS too_long FROM {name}"
    )


CHECK_DIMENSION_KEYS = _with_dims(
    " UNION ALL ".join(
        [
            _check("dim_date", "date_key", ("full_date", "year", "quarter", "month"),
                   {"month_name": 10, "day_name": 10}),
            _check("dim_carrier", "carrier_code", (), {"carrier_code": 5, "carrier_name": 100}),
            _check("dim_airport", "airport_code", (),
                   {"airport_code": 5, "airport_name": 200, "city": 100, "state": 50}),
        ]
    )
)

FACT_DIMENSION_ORPHANS = _with_dims(
    "SELECT 'carrier' AS check_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM wfact "
    "WHERE carrier_code IS NOT NULL AND carrier_code NOT IN (SELECT carrier_code FROM dim_carrier "
    "WHERE carrier_code IS NOT NULL) UNION ALL "
    "SELECT 'origin', CAST(count(*) AS BIGINT) FROM wfact WHERE origin IS NOT NULL AND origin NOT IN "
    "(SELECT airport_code FROM dim_airport WHERE airport_code IS NOT NULL) UNION ALL "
    "SELECT 'dest', CAST(count(*) AS BIGINT) FROM wfact WHERE dest IS NOT NULL AND dest NOT IN "
    "(SELECT airport_code FROM dim_airport WHERE airport_code IS NOT NULL) UNION ALL "
    "SELECT 'date', CAST(count(*) AS BIGINT) FROM wfact WHERE date_key IS NOT NULL AND date_key NOT IN "
    "(SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)"
)

AIRPORT_SPELLING_CONFLICTS = with_curated(
    "SELECT c AS airport_code, CAST(count(*) AS BIGINT) AS spellings FROM ("
    "SELECT DISTINCT c, t, s FROM (SELECT origin AS c, origin_city AS t, origin_state AS s FROM fact "
    "UNION ALL SELECT dest, dest_city, dest_state FROM fact) WHERE c IS NOT NULL) "
    "GROUP BY c HAVING count(*) > 1"
)
