"""Every report with reference SQL, compared row by row with DuckDB, on the
sf0.01 tables and on the odd tables (nulls, repeated rows and keys)."""

import pytest

from casewatch.plans import canada_sql, from_tables, mexico_sql, us_sql, world_sql
from oracle import diff


def _cases():
    out = []
    for module in (world_sql, canada_sql, mexico_sql, us_sql):
        for name, sql in vars(module).items():
            if name.isupper() and not name.startswith("_") and hasattr(from_tables, name.lower()):
                out.append((name.lower(), sql))
    return sorted(out)


CASES = _cases()


# SQL text that is not a whole report: a shared fragment, the exact count
# behind an approximate report, and the statement of a job's final panel.
NOT_REPORTS = {"ANCHOR_CTE", "US_REPORTING_COUNTIES_EXACT", "MX_SNAPSHOT_PANEL_MERGE"}


def test_every_statement_belongs_to_a_report():
    for module in (world_sql, canada_sql, mexico_sql, us_sql):
        for name in vars(module):
            if name.isupper() and not name.startswith("_") and name not in NOT_REPORTS:
                assert hasattr(from_tables, name.lower()), f"{module.__name__}.{name} has no report"
    assert len(CASES) >= 40


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, sql):
    assert diff(getattr(from_tables, name)(spark, sf001), sf001, sql) is None


ODD_CASES = CASES


@pytest.mark.parametrize("name,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_sql_odd(spark, odd, name, sql):
    assert diff(getattr(from_tables, name)(spark, odd), odd, sql) is None
