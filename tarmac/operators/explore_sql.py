"""Reference SQL (DuckDB dialect) for the one-year exploratory analyses (year 2023)."""

from __future__ import annotations

from tarmac.operators.cleanse_sql import ratio, with_curated

CARRIER_ON_TIME_YEAR = with_curated(
    "SELECT carrier_code, total_flights, on_time, "
    f"{ratio('on_time', 'total_flights', 1, 100)} AS on_time_pct FROM ("
    "SELECT carrier_code, CAST(count(*) AS BIGINT) AS total_flights, "
    "CAST(count_if(is_on_time) AS BIGINT) AS on_time FROM fact WHERE year = 2023 GROUP BY carrier_code) "
    "ORDER BY on_time_pct DESC, carrier_code ASC NULLS LAST"
)

DELAY_CATEGORY_SHARE_YEAR = with_curated(
    "SELECT delay_category, flights, "
    f"{ratio('flights', 'sum(flights) OVER ()', 1, 100)} AS pct FROM ("
    "SELECT delay_category, CAST(count(*) AS BIGINT) AS flights FROM fact WHERE year = 2023 "
    "GROUP BY delay_category) ORDER BY flights DESC, delay_category ASC NULLS LAST"
)

DELAY_CAUSE_BREAKDOWN_YEAR = with_curated(
    "SELECT primary_delay_cause, flights, "
    f"{ratio('m', 'flights', 1)} AS avg_delay_min FROM ("
    "SELECT primary_delay_cause, CAST(count(*) AS BIGINT) AS flights, sum(arr_delay_minutes) AS m "
    "FROM fact WHERE year = 2023 AND arr_delay_minutes > 0 GROUP BY primary_delay_cause) "
    "ORDER BY flights DESC, primary_delay_cause ASC NULLS LAST"
)

BUSIEST_ROUTES_YEAR = with_curated(
    "SELECT origin, dest, CAST(count(*) AS BIGINT) AS flights FROM fact WHERE year = 2023 "
    "GROUP BY origin, dest ORDER BY flights DESC, origin ASC NULLS LAST, dest ASC NULLS LAST LIMIT 10"
)

CARRIER_AVG_DELAY_YEAR = with_curated(
    "SELECT carrier_code, avg(arr_delay_minutes) AS avg_delay FROM fact WHERE year = 2023 GROUP BY carrier_code"
)
