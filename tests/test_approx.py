"""Approximate reports checked against exact brute force: sketch-based
counts and percentiles must stay within their stated error."""

import math
from collections import defaultdict

import pytest

from casewatch.plans import from_tables, us_sql
from oracle import duckdb_rows


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, where):
    tables = request.getfixturevalue(where)
    exact = defaultdict(list)
    for r in from_tables.us_county_incidence(spark, tables).collect():
        if r["incidence"] is not None:
            exact[r["date"]].append(r["incidence"])
    got = {r["date"]: r for r in from_tables.us_county_incidence_quantiles_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, values in exact.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row["counties"] == n
        slack = math.ceil(0.01 * n)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{day} {name}={v} is not one of the values"
            assert min(abs(rank - target) for rank in ranks) <= slack
        assert row["p50"] <= row["p90"] <= row["p99"]


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_reporting_counties_within_error(spark, request, where):
    tables = request.getfixturevalue(where)
    _, rows = duckdb_rows(tables, us_sql.US_REPORTING_COUNTIES_EXACT)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r["report_date"]: (r["keys"], r["rows"]) for r in from_tables.us_reporting_counties_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, (keys, lines) in exact.items():
        est, n = got[day]
        assert n == lines
        if keys < 100:
            assert est == keys
        else:
            assert abs(est - keys) <= 0.02 * keys
