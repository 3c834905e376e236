"""Reference SQL (DuckDB dialect) for the raw-feed and fact quality checks."""

from __future__ import annotations

from tarmac.operators.cleanse_sql import (
    MISSING_BY_TABLE,
    DATE_PATTERN,
    DECIMAL_PATTERN,
    ENRICHED_SELECT,
    RAW_SQL,
    RAW_WITH_DELIVERY_SQL,
    as_date,
    as_double,
    as_integer,
    filled_select,
    ratio,
    typed_select,
    with_curated,
)
from tarmac.schema import CURATED_COLUMNS, RAW_COLUMNS, RENAMES, TYPED_COLUMNS

_RAW_YM = (
    f"SELECT *, {as_integer('year', 'int')} AS y, {as_integer('month', 'int')} AS m FROM ({RAW_SQL})"
)

ROWS_BY_YEAR = (
    f"SELECT y AS year, CAST(count(*) AS BIGINT) AS flight_count FROM ({_RAW_YM}) "
    "GROUP BY y ORDER BY y ASC NULLS LAST"
)

NULL_PROFILE = (
    "SELECT CAST(count(*) AS BIGINT) AS total_rows, "
    "CAST(count_if(depdelay IS NULL) AS BIGINT) AS null_dep_delay, "
    "CAST(count_if(arrdelay IS NULL) AS BIGINT) AS null_arr_delay, "
    "CAST(count_if(cancelled IS NULL) AS BIGINT) AS null_cancelled, "
    f"CAST(count_if(distance IS NULL) AS BIGINT) AS null_distance FROM ({RAW_SQL})"
)

CARRIERS_BY_YEAR = (
    f"SELECT y AS year, CAST(count(DISTINCT reporting_airline) AS BIGINT) AS carrier_count FROM ({_RAW_YM}) "
    "GROUP BY y ORDER BY y ASC NULLS LAST"
)

ROWS_BY_MONTH = (
    f"SELECT y AS year, m AS month, CAST(count(*) AS BIGINT) AS flights FROM ({_RAW_YM}) "
    "GROUP BY y, m ORDER BY y ASC NULLS LAST, m ASC NULLS LAST"
)

MISSING_MONTHS = (
    f"WITH ym AS (SELECT DISTINCT CAST(y AS BIGINT) * 12 + m - 1 AS k FROM ({_RAW_YM}) "
    "WHERE y IS NOT NULL AND m BETWEEN 1 AND 12), "
    "span AS (SELECT min(k) AS lo, max(k) AS hi FROM ym WHERE k IS NOT NULL), "
    "every AS (SELECT unnest(range(lo, hi + 1)) AS k FROM span WHERE lo IS NOT NULL) "
    "SELECT CAST(floor(k / 12) AS INTEGER) AS year, CAST(k % 12 + 1 AS INTEGER) AS month FROM every "
    "WHERE k NOT IN (SELECT k FROM ym) ORDER BY year, month"
)


def _cast_sql(raw: str) -> str | None:
    if raw == "flightdate":
        return as_date("flightdate")
    type_name = dict(TYPED_COLUMNS)[RENAMES.get(raw, raw)]
    if type_name in ("int", "bigint"):
        return as_integer(raw, type_name)
    if type_name == "double":
        return as_double(raw)
    return None


_CHECKED = [(c, _cast_sql(c)) for c in RAW_COLUMNS if _cast_sql(c) is not None]

UNPARSEABLE_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NOT NULL AND ({e}) IS NULL) AS BIGINT) AS bad_values "
    f"FROM ({RAW_SQL})"
    for c, e in _CHECKED
)


def _faults(table: str) -> str:
    read = [(c, e) for c, e in sorted(_CHECKED) if c not in MISSING_BY_TABLE[table]]
    unreadable = ", ".join(f"CASE WHEN {c} IS NOT NULL AND ({e}) IS NULL THEN '{c}' END" for c, e in read)
    needed = ("dest", "flightdate", "origin", "reporting_airline")
    missing = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in needed)
    return (
        f"SELECT '{table}' AS table_name, source_file, delivered_at, nullif(concat_ws(',', {unreadable}), '') AS unreadable, "
        f"nullif(concat_ws(',', {missing}), '') AS missing FROM {table}"
    )


QUARANTINE_RAW_ROWS = (
    f"SELECT * FROM ({_faults('flight_records')} UNION ALL {_faults('flight_archive')}) "
    "WHERE unreadable IS NOT NULL OR missing IS NOT NULL"
)

_BY_FILE = (
    f"WITH raw AS ({RAW_WITH_DELIVERY_SQL}), typed AS ({typed_select(extra=('source_file',))}), "
    f"filled AS ({filled_select(extra=('source_file',))}), enriched AS ({ENRICHED_SELECT}), "
    f"given AS (SELECT DISTINCT source_file, {', '.join(CURATED_COLUMNS)} FROM enriched), "
)
PUBLISH_CHECKED_FILES = (
    _BY_FILE + "files AS (SELECT source_file, count(*) AS lines, count_if(unreadable IS NOT NULL OR missing IS NOT NULL) AS faulty "
    f"FROM ({_faults('flight_records')} UNION ALL {_faults('flight_archive')}) GROUP BY source_file), "
    "judged AS (SELECT *, 100 * faulty <= lines AS published FROM files), "
    "marked AS (SELECT g.source_file, bool_or(j.published) OVER "
    f"(PARTITION BY {', '.join(f'g.{c}' for c in CURATED_COLUMNS)}) AS stored "
    "FROM given g JOIN judged j ON g.source_file IS NOT DISTINCT FROM j.source_file) "
    "SELECT j.source_file, CAST(lines AS BIGINT) AS lines, CAST(faulty AS BIGINT) AS faulty, published, "
    "(SELECT CAST(count_if(stored) AS BIGINT) FROM marked m WHERE m.source_file IS NOT DISTINCT FROM j.source_file) AS table_rows "
    "FROM judged j"
)

_FLIGHT = "year, month, dayofmonth, reporting_airline, flight_number_reporting_airline, origin, dest"
_LINE = ("delivered_at", "tail_number", "depdelay", "arrdelay", "cancelled", "cancellationcode", "diverted")

MERGE_FLIGHT_REVISIONS = f"""
WITH lines AS (SELECT DISTINCT * FROM flight_records),
numbered AS (
    SELECT *, CASE WHEN {" OR ".join(f"{c} IS NULL" for c in _FLIGHT.split(", "))} THEN row_number() OVER () END AS own
    FROM lines
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY {_FLIGHT}, own) AS versions, row_number() OVER (
        PARTITION BY {_FLIGHT}, own ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _LINE)}) AS turn
    FROM numbered
)
SELECT {", ".join(f"{c} AS {c}" for c in _FLIGHT.split(", "))}, versions, {", ".join(f"{c} AS {c}" for c in _LINE)}
FROM ranked WHERE turn = 1
"""

DELIVERY_BY_MONTH = (
    f"SELECT {as_integer('year', 'int')} AS year, {as_integer('month', 'int')} AS month, "
    "CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT source_file) AS BIGINT) AS file_count, "
    "min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered "
    f"FROM ({RAW_WITH_DELIVERY_SQL}) GROUP BY ALL"
)

ROWS_PER_FILE = (
    "SELECT source_file, CAST(count(*) AS BIGINT) AS row_count, min(delivered_at) AS delivered_first, "
    f"max(delivered_at) AS delivered_last FROM ({RAW_WITH_DELIVERY_SQL}) GROUP BY source_file"
)

NULL_FILL_AUDIT = with_curated(
    "SELECT CAST(count_if(t.carrier_delay IS NULL) AS BIGINT) AS null_before, "
    "CAST((SELECT count_if(carrier_delay IS NULL) FROM filled) AS BIGINT) AS null_after FROM typed t"
)

DEDUP_AUDIT = with_curated(
    "SELECT b AS rows_before, a AS rows_after, b - a AS rows_removed FROM "
    "(SELECT CAST((SELECT count(*) FROM raw) AS BIGINT) AS b, CAST((SELECT count(*) FROM fact) AS BIGINT) AS a)"
)

TABLE_SHAPE = (
    "SELECT CAST((SELECT count(*) FROM flight_records) + (SELECT count(*) FROM flight_archive) AS BIGINT) "
    "AS raw_rows, CAST((SELECT count(DISTINCT lower(trim(column_name))) FROM ("
    "SELECT column_name FROM (DESCRIBE flight_records) UNION ALL "
    "SELECT column_name FROM (DESCRIBE flight_archive))) AS INTEGER) AS raw_columns, "
    "35 AS selected_columns, 48 AS enriched_columns, 45 AS final_columns"
)

CAUSE_SUM_MISMATCH = with_curated(
    "SELECT year, carrier_code, CAST(count(*) AS BIGINT) AS late_flights, "
    "CAST(count_if(total_delay_minutes <> arr_delay_minutes) AS BIGINT) AS mismatched, "
    "CAST(count_if(total_delay_minutes = 0) AS BIGINT) AS no_cause "
    "FROM fact WHERE arr_delay_minutes > 0 GROUP BY year, carrier_code"
)

_COLUMNS = (
    "SELECT table_name, lower(trim(column_name)) AS column_name, CAST(ordinal_position AS INTEGER) AS position, "
    "data_type FROM information_schema.columns WHERE table_name IN ('flight_records', 'flight_archive')"
)

RAW_COLUMN_PRESENCE = (
    f"WITH c AS ({_COLUMNS}), t AS (SELECT DISTINCT table_name FROM c), n AS (SELECT DISTINCT column_name FROM c) "
    "SELECT t.table_name, n.column_name, c.position IS NOT NULL AS present, c.position "
    "FROM t CROSS JOIN n LEFT JOIN c ON c.table_name = t.table_name AND c.column_name = n.column_name"
)

_WHOLE = "TRY_CAST(CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN v END AS DECIMAL(38,0))"


def _inferred(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, lower(trim(c)) AS column_name, count(v) AS n, "
        f"count_if(v IS NOT NULL AND NOT coalesce({_WHOLE} BETWEEN -2147483648 AND 2147483647, false)) AS bad_int, "
        f"count_if(v IS NOT NULL AND NOT coalesce({_WHOLE} BETWEEN -9223372036854775808 AND 9223372036854775807, "
        "false)) AS bad_bigint, "
        f"count_if(v IS NOT NULL AND NOT regexp_full_match(v, '{DECIMAL_PATTERN}')) AS bad_double, "
        f"count_if(v IS NOT NULL AND NOT (regexp_full_match(v, '{DATE_PATTERN}') AND TRY_CAST(v AS DATE) IS NOT NULL)) "
        "AS bad_date "
        f"FROM (SELECT c, trim(v) AS v FROM (UNPIVOT (SELECT * EXCLUDE (delivered_at) FROM {table}) "
        "ON COLUMNS(*) INTO NAME c VALUE v)) GROUP BY c"
    )


INFER_RAW_SCHEMA = (
    f"WITH c AS ({_COLUMNS}), s AS ({_inferred('flight_records')} UNION ALL {_inferred('flight_archive')}) "
    "SELECT c.table_name, c.column_name, CASE WHEN c.data_type LIKE 'TIMESTAMP%' THEN 'timestamp' "
    "WHEN coalesce(s.n, 0) = 0 THEN 'string' WHEN s.bad_int = 0 THEN 'int' WHEN s.bad_bigint = 0 THEN 'bigint' "
    "WHEN s.bad_double = 0 THEN 'double' WHEN s.bad_date = 0 THEN 'date' ELSE 'string' END AS inferred_type, "
    "CAST(CASE WHEN c.data_type LIKE 'TIMESTAMP%' THEN (SELECT count(delivered_at) FROM "
    "(SELECT delivered_at FROM flight_records WHERE c.table_name = 'flight_records' UNION ALL "
    "SELECT delivered_at FROM flight_archive WHERE c.table_name = 'flight_archive')) "
    "ELSE coalesce(s.n, 0) END AS BIGINT) AS non_null "
    "FROM c LEFT JOIN s ON s.table_name = c.table_name AND s.column_name = c.column_name"
)

REVISION_IMPACT = (
    "WITH raw_r AS (SELECT *, CAST(coalesce(contains(source_file, '_rev'), false) AS INTEGER) AS _rev "
    f"FROM ({RAW_WITH_DELIVERY_SQL})), "
    f"typed_r AS ({typed_select('raw_r', ('_rev',))}), "
    f"filled_r AS ({filled_select('typed_r', ('_rev',))}), "
    f"enriched_r AS ({ENRICHED_SELECT.replace('FROM filled', 'FROM filled_r')}), "
    f"per_row AS (SELECT {', '.join(CURATED_COLUMNS)}, min(_rev) AS only_rev FROM enriched_r GROUP BY ALL), "
    "per_month AS (SELECT year, month, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(sum(only_rev) AS BIGINT) AS only_in_revisions FROM per_row GROUP BY ALL), "
    f"lines AS (SELECT {as_integer('year', 'int')} AS y, {as_integer('month', 'int')} AS m, "
    "CAST(sum(_rev) AS BIGINT) AS revision_lines FROM raw_r GROUP BY ALL) "
    "SELECT p.year, p.month, p.rows, p.only_in_revisions, l.revision_lines FROM per_month p JOIN lines l "
    "ON p.year IS NOT DISTINCT FROM l.y AND p.month IS NOT DISTINCT FROM l.m"
)


def _shift_sql(after: str, before: str) -> str:
    return f"CAST(CAST({after} AS DECIMAL(20,2)) - CAST({before} AS DECIMAL(20,2)) AS DOUBLE)"


LATE_FILE_KPI_SHIFT = (
    "WITH raw_r AS (SELECT *, CAST(coalesce(contains(source_file, '_rev'), false) AS INTEGER) AS _rev "
    f"FROM ({RAW_WITH_DELIVERY_SQL})), "
    f"typed_r AS ({typed_select('raw_r', ('_rev',))}), "
    f"filled_r AS ({filled_select('typed_r', ('_rev',))}), "
    f"enriched_r AS ({ENRICHED_SELECT.replace('FROM filled', 'FROM filled_r')}), "
    f"per_row AS (SELECT {', '.join(CURATED_COLUMNS)}, min(_rev) AS only_rev FROM enriched_r GROUP BY ALL), "
    "per_month AS (SELECT year, month, "
    "CAST(count_if(only_rev = 0) AS BIGINT) AS flights_before, CAST(count(*) AS BIGINT) AS flights_after, "
    "count_if(only_rev = 0 AND is_on_time) AS ob, count_if(is_on_time) AS oa, "
    "coalesce(sum(CASE WHEN only_rev = 0 THEN arr_delay_minutes END), 0) AS ab, "
    "coalesce(sum(arr_delay_minutes), 0) AS aa FROM per_row GROUP BY ALL), "
    "figures AS (SELECT year, month, flights_before, flights_after, "
    f"{ratio('ob', 'flights_before', 2, 100)} AS on_time_pct_before, "
    f"{ratio('oa', 'flights_after', 2, 100)} AS on_time_pct_after, "
    f"{ratio('ab', 'flights_before', 2)} AS avg_arr_delay_before, "
    f"{ratio('aa', 'flights_after', 2)} AS avg_arr_delay_after FROM per_month) "
    "SELECT year, month, flights_before, flights_after, on_time_pct_before, on_time_pct_after, "
    f"{_shift_sql('on_time_pct_after', 'on_time_pct_before')} AS on_time_pct_shift, "
    "avg_arr_delay_before, avg_arr_delay_after, "
    f"{_shift_sql('avg_arr_delay_after', 'avg_arr_delay_before')} AS avg_arr_delay_shift FROM figures"
)
