"""Reference SQL (DuckDB dialect) for the curation stages, used to test the Spark operators.

Each constant is one SELECT over the raw tables registered as views named
``flight_records``, ``flight_archive`` and ``carrier_names``.  ``CURATED_CTES``
is the shared prefix that the other reference queries build on: ``raw`` (both
layouts by name), ``typed``, ``filled``, ``enriched``, ``fact`` (the curated
rows) and ``wfact`` (year and month taken from flight_date).

Rounded ratios use integer arithmetic on values scaled by 10^6, which is exact
for counts and whole-minute sums, and so agrees with ``exact_ratio``.
"""

from __future__ import annotations

from tarmac.schema import CAUSES, CURATED_COLUMNS, RAW_COLUMNS, RENAMES, TYPED_COLUMNS

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Columns of each raw layout that the curation uses but the layout lacks.
MISSING_BY_TABLE = {"flight_records": (), "flight_archive": ("depdel15", "arrdel15")}


def number_text(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '{DECIMAL_PATTERN}') THEN trim({x}) END"


def as_integer(x: str, type_name: str) -> str:
    sql_type = {"int": "INTEGER", "bigint": "BIGINT"}[type_name]
    return f"TRY_CAST(trunc(TRY_CAST({number_text(x)} AS DECIMAL(38,18))) AS {sql_type})"


def as_double(x: str) -> str:
    return f"TRY_CAST({number_text(x)} AS DOUBLE)"


def as_date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{DATE_PATTERN}') THEN TRY_CAST({x} AS DATE) END"


def ratio(n: str, d: str, decimals: int, scale: int = 1) -> str:
    """Exact ``round(scale * n / d, decimals)``, halves away from zero, as DOUBLE."""
    s = 10 ** decimals
    num = f"CAST(round(({n}) * 1000000) AS HUGEINT)"
    den = f"CAST(({d}) AS HUGEINT)"
    q = f"((2 * {s * scale} * abs({num}) + {den} * 1000000) // (2 * {den} * 1000000))"
    return f"(CASE WHEN ({d}) > 0 THEN sign({num}) * CAST({q} AS DOUBLE) / {s} END)"


def _raw_select(table: str, extra: tuple[str, ...] = ()) -> str:
    missing = MISSING_BY_TABLE[table]
    cols = [f"CAST(NULL AS VARCHAR) AS {c}" if c in missing else f"CAST({c} AS VARCHAR) AS {c}" for c in RAW_COLUMNS]
    return f"SELECT {', '.join(cols + list(extra))} FROM {table}"


RAW_SQL = f"{_raw_select('flight_records')} UNION ALL {_raw_select('flight_archive')}"

_DELIVERY = ("CAST(source_file AS VARCHAR) AS source_file", "CAST(delivered_at AS TIMESTAMP) AS delivered_at")
RAW_WITH_DELIVERY_SQL = (
    f"{_raw_select('flight_records', _DELIVERY)} UNION ALL {_raw_select('flight_archive', _DELIVERY)}"
)


def typed_select(source: str = "raw", extra: tuple[str, ...] = ()) -> str:
    cols = []
    inverse = {v: k for k, v in RENAMES.items()}
    for name, type_name in TYPED_COLUMNS:
        raw = inverse.get(name, name)
        if type_name in ("int", "bigint"):
            cols.append(f"{as_integer(raw, type_name)} AS {name}")
        elif type_name == "double":
            cols.append(f"{as_double(raw)} AS {name}")
        else:
            cols.append(f"{raw} AS {name}")
    cols.append(f"{as_date('flightdate')} AS flight_date")
    return f"SELECT {', '.join(cols + list(extra))} FROM {source}"


_FILLED = ("carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
           "dep_delay_minutes", "arr_delay_minutes", "cancelled", "diverted")
_WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
_MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August",
           "September", "October", "November")


def _case(col: str, names: tuple[str, ...], fallback: str) -> str:
    whens = " ".join(f"WHEN {col} = {i} THEN '{n}'" for i, n in enumerate(names, start=1))
    return f"CASE {whens} ELSE '{fallback}' END"


_m = "greatest(" + ", ".join(c for c, _ in CAUSES) + ")"
_cause_whens = " ".join(f"WHEN {c} = {_m} AND {_m} > 0 THEN '{label}'" for c, label in CAUSES)

ENRICHED_SELECT = (
    "SELECT *, "
    "coalesce(arr_delay <= 15, false) AS is_on_time, "
    "coalesce(cancelled = 1, false) AS is_cancelled, "
    "coalesce(diverted = 1, false) AS is_diverted, "
    "CASE WHEN cancelled = 1 THEN 'Cancelled' WHEN arr_delay IS NULL THEN 'Unknown' "
    "WHEN arr_delay <= 0 THEN 'On-Time' WHEN arr_delay <= 15 THEN 'Minor (1-15 min)' "
    "WHEN arr_delay <= 60 THEN 'Moderate (16-60 min)' WHEN arr_delay <= 180 THEN 'Severe (1-3 hrs)' "
    "ELSE 'Extreme (3+ hrs)' END AS delay_category, "
    f"CASE WHEN cancelled = 1 THEN 'Cancelled' WHEN arr_delay <= 0 THEN 'None' {_cause_whens} "
    "ELSE 'Other' END AS primary_delay_cause, "
    f"{_case('dayofweek', _WEEKDAYS, 'Saturday')} AS day_name, "
    "coalesce(dayofweek IN (1, 7), false) AS is_weekend, "
    "TRY_CAST(floor(scheduled_dep_time / 100) AS INTEGER) AS dep_hour, "
    "origin || '-' || dest AS route, "
    "carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay AS total_delay_minutes, "
    "CAST(year(flight_date) * 10000 + month(flight_date) * 100 + day(flight_date) AS INTEGER) AS date_key, "
    f"{_case('month', _MONTHS, 'December')} AS month_name "
    "FROM filled"
)

_TYPED_NAMES = [n for n, _ in TYPED_COLUMNS] + ["flight_date"]


def filled_select(source: str = "typed", extra: tuple[str, ...] = ()) -> str:
    cols = [f"coalesce({c}, 0) AS {c}" if c in _FILLED else c for c in _TYPED_NAMES] + list(extra)
    return f"SELECT {', '.join(cols)} FROM {source}"


FILLED_SELECT = filled_select()

CURATED_CTES = (
    f"raw AS ({RAW_SQL}), "
    f"typed AS ({typed_select()}), "
    f"filled AS ({FILLED_SELECT}), "
    f"enriched AS ({ENRICHED_SELECT}), "
    f"fact AS (SELECT DISTINCT {', '.join(CURATED_COLUMNS)} FROM enriched), "
    "wfact AS (SELECT * REPLACE (CAST(year(flight_date) AS INTEGER) AS year, "
    "CAST(month(flight_date) AS INTEGER) AS month) FROM fact)"
)


def with_curated(select: str) -> str:
    """A reference query over the curated CTEs."""
    return f"WITH {CURATED_CTES} {select}"


READ_RAW_BY_NAME = RAW_SQL
CAST_FLIGHT_TYPES = with_curated("SELECT * FROM typed")
FILL_FLIGHT_NULLS = with_curated("SELECT * FROM filled")
FLIGHT_STATUS_FLAGS = with_curated(
    "SELECT arr_delay, cancelled, diverted, is_on_time, is_cancelled, is_diverted FROM enriched"
)
DELAY_SEVERITY = with_curated("SELECT cancelled, arr_delay, delay_category FROM enriched")
PRIMARY_DELAY_CAUSE = with_curated(
    "SELECT cancelled, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, "
    "late_aircraft_delay, primary_delay_cause FROM enriched"
)
CALENDAR_LABELS = with_curated(
    "SELECT dayofweek, month, flight_date, day_name, is_weekend, month_name, date_key FROM enriched"
)
ROUTE_HOUR_TOTAL = with_curated(
    "SELECT origin, dest, scheduled_dep_time, carrier_delay, weather_delay, nas_delay, security_delay, "
    "late_aircraft_delay, route, dep_hour, total_delay_minutes FROM enriched"
)
CURATE_FLIGHTS = with_curated("SELECT * FROM fact")
READ_CURATED_YEAR = with_curated("SELECT * FROM fact WHERE year = 2023")
