"""Reference SQL (DuckDB dialect) for the dashboard datasets, over all years of the warehouse fact."""

from __future__ import annotations

from tarmac.operators.cleanse_sql import ratio, with_curated
from tarmac.schema import CAUSES

_P = (
    "CAST(count(*) AS BIGINT) AS total_flights, count_if(is_on_time) AS o, "
    "sum(arr_delay_minutes) AS a, count_if(is_cancelled) AS c"
)

KPI_SUMMARY = with_curated(
    f"SELECT total_flights, {ratio('o', 'total_flights', 2, 100)} AS on_time_pct, "
    f"{ratio('a', 'total_flights', 2)} AS avg_arr_delay, {ratio('c', 'total_flights', 2, 100)} AS cancellation_rate "
    f"FROM (SELECT {_P} FROM wfact)"
)

MONTHLY_ON_TIME_YOY = with_curated(
    f"SELECT m.year, m.month, {ratio('m.o', 'm.n', 2, 100)} AS on_time_pct, "
    f"{ratio('p.o', 'p.n', 2, 100)} AS prev_year_pct, "
    f"{ratio('m.o * p.n - p.o * m.n', 'm.n * p.n', 2, 100)} AS change FROM "
    "(SELECT year, month, count_if(is_on_time) AS o, count(*) AS n FROM wfact "
    "WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL) m LEFT JOIN "
    "(SELECT year, month, count_if(is_on_time) AS o, count(*) AS n FROM wfact "
    "WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL) p ON p.year = m.year - 1 AND p.month = m.month"
)

CARRIER_RANKING = with_curated(
    "SELECT carrier_code, carrier_name, total_flights, "
    f"{ratio('o', 'total_flights', 2, 100)} AS on_time_pct, "
    "CAST(rank() OVER (ORDER BY CAST(o AS HUGEINT) * 1000000000000000000 // total_flights DESC) AS INTEGER) AS rank FROM ("
    f"SELECT f.carrier_code, n.carrier_name, {_P} FROM wfact f JOIN carrier_names n "
    "ON f.carrier_code = n.carrier_code GROUP BY ALL)"
)

WEEKDAY_PATTERN = with_curated(
    f"SELECT dayofweek, day_name, total_flights, {ratio('a', 'total_flights', 2)} AS avg_arr_delay, "
    f"{ratio('o', 'total_flights', 2, 100)} AS on_time_pct FROM (SELECT dayofweek, day_name, {_P} "
    "FROM wfact GROUP BY ALL)"
)

_SUMS = ", ".join(f"sum({c}) AS {c}" for c, _ in CAUSES)
_TOTAL = " + ".join(c for c, _ in CAUSES)

CAUSE_MINUTES_BY_CARRIER = with_curated(
    " UNION ALL ".join(
        f"SELECT carrier_code, '{label}' AS cause, {c} AS minutes, "
        f"CASE WHEN ({_TOTAL}) <> 0 THEN {ratio(c, _TOTAL, 2, 100)} END AS share_pct "
        f"FROM (SELECT carrier_code, {_SUMS} FROM wfact GROUP BY carrier_code)"
        for c, label in CAUSES
    )
)

PRIMARY_CAUSE_DISTRIBUTION = with_curated(
    f"SELECT primary_delay_cause, flights, {ratio('flights', 'sum(flights) OVER ()', 2, 100)} AS pct FROM "
    "(SELECT primary_delay_cause, CAST(count(*) AS BIGINT) AS flights FROM wfact "
    "WHERE arr_delay_minutes > 0 GROUP BY ALL)"
)

SEVERITY_DISTRIBUTION = with_curated(
    f"SELECT delay_category, flights, {ratio('flights', 'sum(flights) OVER ()', 1, 100)} AS pct FROM "
    "(SELECT delay_category, CAST(count(*) AS BIGINT) AS flights FROM wfact GROUP BY ALL)"
)

MONTHLY_CAUSE_TREND = with_curated(
    " UNION ALL ".join(
        f"SELECT year, month, '{label}' AS cause, {c} AS minutes "
        f"FROM (SELECT year, month, {_SUMS} FROM wfact GROUP BY year, month)"
        for c, label in CAUSES
    )
)

ROUTE_SUMMARY = with_curated(
    f"SELECT route, total_flights, {ratio('a', 'total_flights', 2)} AS avg_arr_delay, "
    f"{ratio('dist', 'dist_n', 0)} AS avg_distance, CAST(o AS BIGINT) AS on_time_flights, "
    f"{ratio('o', 'total_flights', 2, 100)} AS on_time_pct, CAST(c AS BIGINT) AS cancellations, "
    f"total_delay_minutes FROM (SELECT route, {_P}, sum(distance) AS dist, count(distance) AS dist_n, "
    "sum(total_delay_minutes) AS total_delay_minutes FROM wfact GROUP BY route)"
)

WEEKDAY_HOUR_HEATMAP = with_curated(
    "SELECT dayofweek, "
    + ", ".join(f"max(CASE WHEN dep_hour = {h} THEN v END) AS h{h}" for h in range(25))
    + f" FROM (SELECT dayofweek, dep_hour, {ratio('a', 'n', 2)} AS v FROM (SELECT dayofweek, dep_hour, "
    "count(*) AS n, sum(arr_delay_minutes) AS a FROM wfact WHERE dep_hour IS NOT NULL GROUP BY ALL)) "
    "GROUP BY dayofweek"
)

TOP_ROUTES = with_curated(
    "SELECT route, CAST(count(*) AS BIGINT) AS flights FROM wfact WHERE route IS NOT NULL "
    "GROUP BY route ORDER BY flights DESC, route ASC LIMIT 20"
)

ON_TIME_BY_STATE = with_curated(
    f"SELECT origin_state, total_flights, {ratio('o', 'total_flights', 2, 100)} AS on_time_pct "
    f"FROM (SELECT origin_state, {_P} FROM wfact GROUP BY origin_state)"
)

YEARLY_SEASONAL_TREND = with_curated(
    f"SELECT 'year' AS grouping, year AS period, total_flights, {ratio('o', 'total_flights', 2, 100)} AS on_time_pct "
    f"FROM (SELECT year, {_P} FROM wfact GROUP BY year) UNION ALL "
    f"SELECT 'month', month, total_flights, {ratio('o', 'total_flights', 2, 100)} "
    f"FROM (SELECT month, {_P} FROM wfact GROUP BY month)"
)

DAYPART_DELAY = with_curated(
    f"SELECT daypart, total_flights, {ratio('a', 'total_flights', 2)} AS avg_arr_delay, "
    f"{ratio('o', 'total_flights', 2, 100)} AS on_time_pct FROM (SELECT CASE WHEN dep_hour < 12 THEN 'morning' "
    f"WHEN dep_hour < 17 THEN 'afternoon' ELSE 'evening' END AS daypart, {_P} FROM wfact "
    "WHERE dep_hour IS NOT NULL GROUP BY 1)"
)

ROUTE_VOLUME_VS_DELAY = with_curated(
    f"SELECT quartile, CAST(count(*) AS BIGINT) AS routes, CAST(sum(n) AS BIGINT) AS flights, "
    f"{ratio('sum(a)', 'sum(n)', 2)} AS avg_arr_delay FROM (SELECT route, n, a, "
    "CAST(ntile(4) OVER (ORDER BY n ASC, route ASC) AS INTEGER) AS quartile FROM "
    "(SELECT route, count(*) AS n, sum(arr_delay_minutes) AS a FROM wfact WHERE route IS NOT NULL "
    "GROUP BY route)) GROUP BY quartile"
)

_TOP = "greatest(" + ", ".join(c for c, _ in CAUSES) + ")"
CARRIER_YEAR_SCORECARD = with_curated(
    "SELECT s.carrier_code, s.year, n.carrier_name, total_flights, "
    f"{ratio('o', 'total_flights', 2, 100)} AS on_time_pct, "
    f"{ratio('c', 'total_flights', 2, 100)} AS cancellation_rate, "
    f"{ratio('a', 'total_flights', 2)} AS avg_arr_delay, CASE "
    + " ".join(f"WHEN {c} = {_TOP} AND {_TOP} > 0 THEN '{label}'" for c, label in CAUSES)
    + f" END AS top_cause FROM (SELECT carrier_code, year, {_P}, {_SUMS} FROM wfact GROUP BY ALL) s "
    "LEFT JOIN carrier_names n ON s.carrier_code = n.carrier_code"
)

CANCELLATION_REASONS = with_curated(
    "SELECT c.carrier_code, c.year, c.cancellation_code, c.n AS cancellations, "
    f"{ratio('c.n', 't.total', 2, 100)} AS share_pct FROM "
    "(SELECT carrier_code, year, cancellation_code, CAST(count_if(is_cancelled) AS BIGINT) AS n FROM wfact "
    "GROUP BY ALL HAVING count_if(is_cancelled) > 0) c JOIN "
    "(SELECT carrier_code, year, count(*) AS total FROM wfact GROUP BY ALL) t "
    "ON c.carrier_code IS NOT DISTINCT FROM t.carrier_code AND c.year IS NOT DISTINCT FROM t.year"
)

DIVERSION_RATE_BY_ROUTE = with_curated(
    "SELECT route, year, total_flights, diverted, "
    f"{ratio('diverted', 'total_flights', 2, 100)} AS diversion_rate FROM "
    "(SELECT route, year, CAST(count(*) AS BIGINT) AS total_flights, CAST(count_if(is_diverted) AS BIGINT) "
    "AS diverted FROM wfact GROUP BY ALL)"
)

ORIGIN_HOUR_DEPARTURE_DELAY = with_curated(
    f"SELECT origin, dep_hour, total_flights, {ratio('d', 'total_flights', 2)} AS avg_dep_delay FROM "
    "(SELECT origin, dep_hour, CAST(count(*) AS BIGINT) AS total_flights, sum(dep_delay_minutes) AS d "
    "FROM wfact GROUP BY ALL)"
)
