"""Reference SQL (DuckDB dialect) for the four KPI tables and their reconciliation."""

from __future__ import annotations

from tarmac.operators.cleanse_sql import ratio, with_curated

_NAMES = "LEFT JOIN carrier_names n ON f.carrier_code = n.carrier_code"

MV_DAILY_CARRIER_PERFORMANCE_SELECT = (
    "SELECT flight_date, year, month, month_name, quarter, day_name, is_weekend, carrier_code, carrier_name, "
    "total_flights, on_time_flights, "
    f"{ratio('on_time_flights', 'total_flights', 2, 100)} AS on_time_pct, "
    f"{ratio('a', 'total_flights', 2)} AS avg_arr_delay, {ratio('d', 'total_flights', 2)} AS avg_dep_delay, "
    f"cancellations, {ratio('cancellations', 'total_flights', 2, 100)} AS cancellation_rate, "
    "total_carrier_delay, total_weather_delay, total_nas_delay, total_security_delay, total_late_aircraft_delay "
    "FROM (SELECT f.flight_date, f.year, f.month, f.month_name, f.quarter, f.day_name, f.is_weekend, "
    "f.carrier_code, n.carrier_name, CAST(count(*) AS BIGINT) AS total_flights, "
    "CAST(count_if(f.is_on_time) AS BIGINT) AS on_time_flights, sum(f.arr_delay_minutes) AS a, "
    "sum(f.dep_delay_minutes) AS d, CAST(count_if(f.is_cancelled) AS BIGINT) AS cancellations, "
    "sum(f.carrier_delay) AS total_carrier_delay, sum(f.weather_delay) AS total_weather_delay, "
    "sum(f.nas_delay) AS total_nas_delay, sum(f.security_delay) AS total_security_delay, "
    f"sum(f.late_aircraft_delay) AS total_late_aircraft_delay FROM wfact f {_NAMES} "
    "GROUP BY ALL)"
)

MV_ROUTE_PERFORMANCE_SELECT = (
    "SELECT route, origin, dest, origin_city, origin_state, dest_city, dest_state, year, total_flights, "
    f"{ratio('a', 'total_flights', 2)} AS avg_arr_delay, {ratio('dist', 'dist_n', 0)} AS avg_distance, "
    f"on_time_flights, {ratio('on_time_flights', 'total_flights', 2, 100)} AS on_time_pct, "
    "cancellations, total_delay_minutes FROM (SELECT route, origin, dest, origin_city, origin_state, "
    "dest_city, dest_state, year, CAST(count(*) AS BIGINT) AS total_flights, sum(arr_delay_minutes) AS a, "
    "sum(distance) AS dist, count(distance) AS dist_n, CAST(count_if(is_on_time) AS BIGINT) AS on_time_flights, "
    "CAST(count_if(is_cancelled) AS BIGINT) AS cancellations, sum(total_delay_minutes) AS total_delay_minutes "
    "FROM wfact GROUP BY ALL)"
)

MV_MONTHLY_DELAY_CAUSES_SELECT = (
    "SELECT year, month, month_name, carrier_code, carrier_name, primary_delay_cause, delay_category, "
    f"flight_count, {ratio('a', 'flight_count', 2)} AS avg_delay, carrier_delay_total, weather_delay_total, "
    "nas_delay_total, security_delay_total, late_aircraft_delay_total FROM (SELECT f.year, f.month, "
    "f.month_name, f.carrier_code, n.carrier_name, f.primary_delay_cause, f.delay_category, "
    "CAST(count(*) AS BIGINT) AS flight_count, sum(f.arr_delay_minutes) AS a, "
    "sum(f.carrier_delay) AS carrier_delay_total, sum(f.weather_delay) AS weather_delay_total, "
    "sum(f.nas_delay) AS nas_delay_total, sum(f.security_delay) AS security_delay_total, "
    f"sum(f.late_aircraft_delay) AS late_aircraft_delay_total FROM wfact f {_NAMES} GROUP BY ALL)"
)

MV_HOURLY_HEATMAP_SELECT = (
    "SELECT dayofweek, day_name, dep_hour, year, total_flights, "
    f"{ratio('a', 'total_flights', 2)} AS avg_delay, {ratio('o', 'total_flights', 2, 100)} AS on_time_pct "
    "FROM (SELECT dayofweek, day_name, dep_hour, year, CAST(count(*) AS BIGINT) AS total_flights, "
    "sum(arr_delay_minutes) AS a, count_if(is_on_time) AS o FROM wfact GROUP BY ALL)"
)

MV_DAILY_CARRIER_PERFORMANCE = with_curated(MV_DAILY_CARRIER_PERFORMANCE_SELECT)
MV_ROUTE_PERFORMANCE = with_curated(MV_ROUTE_PERFORMANCE_SELECT)
MV_MONTHLY_DELAY_CAUSES = with_curated(MV_MONTHLY_DELAY_CAUSES_SELECT)
MV_HOURLY_HEATMAP = with_curated(MV_HOURLY_HEATMAP_SELECT)

KPI_RECONCILIATION = with_curated(
    "SELECT t AS table_name, s AS flights_sum, (SELECT CAST(count(*) AS BIGINT) FROM fact) AS fact_rows, "
    "s = (SELECT count(*) FROM fact) AS matches FROM ("
    f"SELECT 'mv_daily_carrier_performance' AS t, CAST(sum(total_flights) AS BIGINT) AS s FROM "
    f"({MV_DAILY_CARRIER_PERFORMANCE_SELECT}) UNION ALL "
    f"SELECT 'mv_route_performance', CAST(sum(total_flights) AS BIGINT) FROM ({MV_ROUTE_PERFORMANCE_SELECT}) "
    f"UNION ALL SELECT 'mv_monthly_delay_causes', CAST(sum(flight_count) AS BIGINT) FROM "
    f"({MV_MONTHLY_DELAY_CAUSES_SELECT}) UNION ALL "
    f"SELECT 'mv_hourly_heatmap', CAST(sum(total_flights) AS BIGINT) FROM ({MV_HOURLY_HEATMAP_SELECT}))"
)
