"""Worked examples for the panel operators, on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casewatch.functions.expressions import per_capita_rate, rescale_rate, round_half_even
from casewatch.operators.checks import consistent_cells, unique_cells
from casewatch.operators.panel import (
    exclude_values,
    fill_with_group_min,
    latest_record,
    rolling_change,
    running_total,
    sum_to_parent,
)

D0 = dt.date(2021, 1, 1)


def day(n):
    return D0 + dt.timedelta(days=n - 1)


def rows_by(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_thirteen_increments(spark):
    # Code 1001, population 2,000, n new cases on day n, for 16 days.
    df = spark.createDataFrame([(1001, day(n), n, 2000) for n in range(1, 17)], "cve_ent long, date date, daily long, pob long")
    out = running_total(df, "cve_ent", "daily", out="confirmed")
    out = rolling_change(out, "cve_ent", "confirmed", rows=14, out="last14")
    out = rolling_change(out, "cve_ent", "confirmed", rows=15, out="last15")
    out = out.withColumn("rate", per_capita_rate("last14", "pob"))
    got = {r["date"]: r for r in out.collect()}
    assert got[day(13)]["last14"] is None
    assert got[day(14)]["confirmed"] == 105 and got[day(14)]["last14"] == 104
    assert got[day(14)]["rate"] == 52.0 and got[day(14)]["last15"] is None
    assert got[day(15)]["last14"] == 117 and got[day(15)]["rate"] == 58.5 and got[day(15)]["last15"] == 119
    assert got[day(16)]["last14"] == 130 and got[day(16)]["rate"] == 65.0 and got[day(16)]["last15"] == 133


def test_locations_never_mix_and_state_totals(spark):
    rows = [(1001, day(n), n, 2000) for n in range(1, 17)] + [(1002, day(n), 2, 500) for n in range(1, 17)]
    df = spark.createDataFrame(rows, "cve_ent long, date date, daily long, pob long")
    panel = running_total(df, "cve_ent", "daily", out="confirmed").withColumn("state", F.lit(1))
    towns = rolling_change(panel, "cve_ent", "confirmed").withColumn("rate", per_capita_rate("last14", "pob"))
    small = {r["date"]: r["rate"] for r in towns.where("cve_ent = 1002").collect()}
    assert all(small[day(n)] is None for n in range(1, 14))
    assert small[day(14)] == 52.0
    states = sum_to_parent(panel, ["state", "date"], {"cases": "confirmed", "population": "pob"})
    states = rolling_change(states, "state", "cases").withColumn("rate", per_capita_rate("last14", "population"))
    got = rows_by(states, "date", "rate")
    assert [got[(day(n),)] for n in (14, 15, 16)] == pytest.approx([52.0, 57.2, 62.4])


def test_blank_day(spark):
    # One case a day for 20 days, day 5 blank.
    rows = [(1, day(n), None if n == 5 else 1) for n in range(1, 21)]
    df = spark.createDataFrame(rows, "cve_ent long, date date, daily long")
    panel = running_total(df, "cve_ent", "daily", out="confirmed")
    cum = rows_by(panel, "date", "confirmed")
    assert [cum[(day(n),)] for n in range(1, 8)] == [1, 2, 3, 4, None, 5, 6]
    change = rows_by(rolling_change(panel, "cve_ent", "confirmed"), "date", "last14")
    assert all(change[(day(n),)] is None for n in range(1, 19))
    assert change[(day(19),)] == 13 and change[(day(20),)] == 13
    totals = sum_to_parent(panel.withColumn("state", F.lit(1)), ["state", "date"], {"cases": "confirmed"})
    assert rows_by(totals, "date", "cases")[(day(5),)] == 0
    state_change = rows_by(rolling_change(totals, "state", "cases"), "date", "last14")
    assert [state_change[(day(n),)] for n in range(14, 21)] == [12, 12, 12, 12, 17, 13, 13]


def test_missing_date_and_correction(spark):
    rows = [(1, day(n), 10 * n) for n in range(1, 16) if n != 7] + [(1, day(16), 5)]
    df = spark.createDataFrame(rows, "k long, date date, cases long")
    got = rows_by(rolling_change(df, "k", "cases"), "date", "last14")
    assert all(got[(day(n),)] is None for n in range(1, 15) if n != 7)
    assert got[(day(15),)] == 140 and got[(day(16),)] == -15


def test_key_repair(spark):
    rows = [("a", None), ("a", 1003.0), ("a", 1001.0), ("b", None)]
    df = spark.createDataFrame(rows, "k string, fips double")
    got = sorted((r["k"], r["f"]) for r in fill_with_group_min(df, "k", "fips", "f").collect())
    assert got == [("a", 1001.0), ("a", 1001.0), ("a", 1003.0), ("b", None)]


def test_exclusion_keeps_null_names(spark):
    df = spark.createDataFrame([("Canada",), ("Repatriated travellers",), (None,), ("Bernépé",)], "prname string")
    got = sorted((r[0] or "") for r in exclude_values(df, "prname", ["Canada", "Repatriated travellers"]).collect())
    assert got == ["", "Bernépé"]


def test_rescale_and_round_half_even(spark):
    df = spark.createDataFrame([(1234.56,), (0.15,), (3.05,), (250.0,)], "x double")
    out = df.select(
        round_half_even(rescale_rate("x", 1_000_000), 4).alias("r"), rescale_rate("x", 100_000, False).alias("c")
    ).collect()
    assert [r["r"] for r in out[:3]] == [1.2346, 0.0001, 0.0031]
    assert out[3]["c"] == 2.5


def test_zero_population_gives_null(spark):
    df = spark.createDataFrame([(10, 0), (10, None), (10, 1000)], "c long, p long")
    assert [r[0] for r in df.select(per_capita_rate("c", "p")).collect()] == [None, None, 10.0]


def test_latest_record_keeps_blank_value(spark):
    df = spark.createDataFrame([("a", day(1), 1.0), ("a", day(2), None), ("b", day(1), 3.0)], "location string, date date, v double")
    got = {r["location"]: (r["date"], r["v"]) for r in latest_record(df, "location", ["v"]).collect()}
    assert got == {"a": (day(2), None), "b": (day(1), 3.0)}


def test_cell_checks(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 1.0), ("b", 1, None), ("b", 1, None)], "l string, d int, v double")
    assert sorted(tuple(r) for r in consistent_cells(df, ["l", "d"], "v", "t").collect()) == [("a", 1, 1.0), ("b", 1, None)]
    bad = spark.createDataFrame([("a", 1, 1.0), ("a", 1, None)], "l string, d int, v double")
    with pytest.raises(Exception, match="conflicting"):
        consistent_cells(bad, ["l", "d"], "v", "t").collect()
    with pytest.raises(Exception, match="repeated"):
        unique_cells(df, ["l", "d"], "v", "t").collect()
