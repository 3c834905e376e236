"""Reference SQL (DuckDB dialect) for missed connections and the minutes that routes need."""

from __future__ import annotations

from tarmac.operators.cleanse_sql import ratio, with_curated

_FLIGHTS = (
    "SELECT *, 60 * (scheduled_dep_time // 100) + scheduled_dep_time % 100 AS dep, "
    "60 * (scheduled_arr_time // 100) + scheduled_arr_time % 100 AS arr FROM fact WHERE carrier_code IS NOT NULL "
    "AND origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL "
    "AND scheduled_dep_time BETWEEN 0 AND 2400 AND scheduled_arr_time BETWEEN 0 AND 2400"
)

MISSED_CONNECTIONS = with_curated(
    "SELECT airport_code, carrier_code, connections, missed, "
    f"{ratio('missed', 'connections', 2, 100)} AS missed_pct FROM ("
    "SELECT a.dest AS airport_code, a.carrier_code, CAST(count(*) AS BIGINT) AS connections, "
    "CAST(count_if(NOT coalesce(NOT a.is_cancelled AND NOT a.is_diverted AND NOT b.is_cancelled "
    "AND b.dep + b.dep_delay - a.arr - a.arr_delay >= 30, false)) AS BIGINT) AS missed "
    f"FROM ({_FLIGHTS}) a JOIN ({_FLIGHTS}) b ON a.carrier_code = b.carrier_code AND a.flight_date = b.flight_date "
    "AND a.dest = b.origin AND b.dest <> a.origin AND b.dep - a.arr BETWEEN 30 AND 180 AND a.arr >= a.dep GROUP BY ALL)"
)

BLOCK_TIME_PLAN = with_curated(
    "SELECT origin, dest, carrier_code, flights, s[(flights + 1) // 2] AS scheduled_minutes, "
    "a[(flights + 1) // 2] AS typical_minutes, a[(80 * flights + 99) // 100] AS needed_minutes, "
    f"{ratio('kept', 'flights', 2, 100)} AS kept_pct FROM (SELECT origin, dest, carrier_code, "
    "CAST(count(*) AS BIGINT) AS flights, list_sort(list(scheduled_elapsed_time)) AS s, "
    "list_sort(list(actual_elapsed_time)) AS a, count_if(actual_elapsed_time <= scheduled_elapsed_time) AS kept "
    "FROM fact WHERE NOT is_cancelled AND NOT is_diverted AND scheduled_elapsed_time IS NOT NULL "
    "AND actual_elapsed_time IS NOT NULL GROUP BY origin, dest, carrier_code)"
)
