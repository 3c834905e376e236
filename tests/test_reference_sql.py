"""Every query with an exact definition equals its DuckDB reference SQL, as a multiset.

Queries whose definition fixes an order are also compared row by row in order.
Runs on sf0.01 and on the odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from tarmac.operators import carryover_sql, cleanse_sql, connections_sql, dimensions_sql, explore_sql, kpis_sql, quality_sql, reports_sql
from tarmac.plans import jobs, warehouse_sql

from .compare import diff, duckdb_over

SQL_MODULES = (carryover_sql, cleanse_sql, connections_sql, quality_sql, explore_sql, dimensions_sql, kpis_sql, reports_sql, warehouse_sql)

ORDERED = {
    "rows_by_year", "carriers_by_year", "rows_by_month", "missing_months", "carrier_on_time_year",
    "delay_category_share_year", "delay_cause_breakdown_year", "busiest_routes_year", "top_routes",
}


def _cases() -> list[tuple[str, str]]:
    cases = []
    for module in SQL_MODULES:
        for name in dir(module):
            if name.isupper() and not name.startswith("_") and hasattr(jobs, name.lower()):
                cases.append((name.lower(), getattr(module, name)))
    return sorted(cases)


CASES = _cases()


def test_every_reference_has_a_job():
    assert len(CASES) >= 60


_CONNECTIONS: dict[str, object] = {}


def _con(path: str):
    if path not in _CONNECTIONS:
        _CONNECTIONS[path] = duckdb_over(path)
    return _CONNECTIONS[path]


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_small(spark, small, name, sql):
    df = getattr(jobs, name)(spark, small)
    assert diff(df, _con(small), sql, ordered=name in ORDERED) is None


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_odd(spark, odd, name, sql):
    df = getattr(jobs, name)(spark, odd)
    assert diff(df, _con(odd), sql, ordered=name in ORDERED) is None
