"""Reference SQL (DuckDB dialect) for delay carried over between flights of an aircraft."""

from __future__ import annotations

from tarmac.operators.cleanse_sql import as_date, as_double, as_integer, ratio

DELAY_CARRYOVER_BY_CARRIER = (
    "WITH flown AS (SELECT tail_number, "
    f"{as_date('FlightDate')} AS d, {as_integer('CRSDepTime', 'bigint')} AS t, {as_double('DepDelay')} AS dep, "
    f"{as_double('ArrDelay')} AS arr, {as_double('Cancelled')} AS cancelled, Reporting_Airline AS carrier_code "
    "FROM flight_records), "
    "legs AS (SELECT tail_number, d, t, max(dep) AS dep, max(arr) AS arr, min(carrier_code) AS carrier_code FROM flown "
    "WHERE cancelled IS DISTINCT FROM 1 AND tail_number IS NOT NULL AND d IS NOT NULL AND t IS NOT NULL "
    "AND dep IS NOT NULL AND arr IS NOT NULL GROUP BY tail_number, d, t), "
    "linked AS (SELECT carrier_code, dep > 15 AS late, p.arr > 15 AS before FROM (SELECT *, "
    "(SELECT max(q.t) FROM legs q WHERE q.tail_number = l.tail_number AND q.d = l.d AND q.t < l.t) AS pt FROM legs l) x "
    "JOIN (SELECT tail_number, d, t, arr FROM legs) p ON p.tail_number = x.tail_number AND p.d = x.d AND p.t = x.pt) "
    "SELECT carrier_code, linked_legs, after_late, late_after_late, late_after_on_time, "
    f"{ratio('late_after_late', 'after_late', 2, 100)} AS carryover_pct FROM (SELECT carrier_code, "
    "count(*) AS linked_legs, count_if(before) AS after_late, count_if(before AND late) AS late_after_late, "
    "count_if(NOT before AND late) AS late_after_on_time FROM linked GROUP BY carrier_code)"
)
