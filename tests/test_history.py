"""Corrected files, the archive and the reports across feeds."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casewatch.operators.checks import FeedError
from casewatch.plans import alarms, history, history_sql, us
from casewatch.sources.file_versions import add_versions, lines_as_of
from casewatch.sources.tables import read_table
from oracle import diff

REPORTS = ["us_republished_files_merge", "us_county_top_incidence", "common_panel_latest", "mx_municipality_lookback"]


@pytest.mark.parametrize("name", REPORTS)
def test_matches_sql(spark, sf001, name):
    assert diff(getattr(history, name)(spark, sf001), sf001, getattr(history_sql, name.upper())) is None


def test_alarm_spells_match_sql(spark, sf001):
    assert diff(alarms.incidence_alarm_job(spark, sf001), sf001, history_sql.INCIDENCE_ALARM_JOB) is None


def test_alarm_spells_of_few_values(spark):
    """Invented values: a gap within a spell, a tie for the peak, a spell that ends, and one that goes on."""
    day = lambda n: dt.date(2022, 1, n)
    values = {1: 2.0, 2: None, 4: 3.0, 5: 3.0, 6: 1.9, 7: float("nan"), 8: 2.5, 9: None}
    rows = [("a", "X", day(n), value) for n, value in values.items()] + [("b", "X", day(1), 1.0)]
    found = alarms.alarm_spells(spark.createDataFrame(rows, "level string, location string, date date, incidence double"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "X", day(1), day(5), 3, 3.0, day(4), False),
        ("a", "X", day(8), day(8), 1, 2.5, day(8), True),
    }


def test_corrected_files_of_the_odd_tables_match_sql(spark, odd):
    assert diff(history.us_republished_files_merge(spark, odd), odd, history_sql.US_REPUBLISHED_FILES_MERGE) is None


def test_versions_in_any_order_and_again_give_the_same_lines(spark, scratch):
    """Invented versions of two files: one withdraws all US lines, one comes too late."""
    at = lambda day, hour=12: dt.datetime(2022, 1, day, hour)
    versions = {
        None: [("01-01-2022.csv", "US", 1), ("01-01-2022.csv", "US", 1), ("01-02-2022.csv", "US", 2), ("01-02-2022.csv", "Elsewhere", 3)],
        at(5): [("01-01-2022.csv", "US", 4)],
        at(6): [("01-01-2022.csv", "US", 5), ("01-01-2022.csv", "US", 6), ("01-02-2022.csv", "Elsewhere", 7)],
        at(6, 13): [("01-01-2022.csv", "US", 8)],
    }
    schema = "source_file string, country_region string, confirmed long, published timestamp_ntz"
    found = []
    for i, order in enumerate(([None, at(5), at(6), at(6, 13)], [at(6, 13), at(6), None, at(5), at(6)])):
        for published in order:
            rows = [(*row, published) for row in versions[published]]
            add_versions(spark.createDataFrame(rows, schema), f"{scratch}/{i}")
        seen = {day: lines_as_of(spark, f"{scratch}/{i}", at(day)).select("source_file", "confirmed").collect() for day in (4, 5, 6)}
        found.append({day: sorted(r.confirmed for r in rows) for day, rows in seen.items()})
    assert found[0] == found[1] == {4: [1, 1, 2], 5: [2, 4], 6: [5, 6]}


def test_revisions_equal_separate_runs(spark, sf0001):
    census = read_table(spark, sf0001, "county_population")
    table = history._all_versions(spark, sf0001)
    runs = history.daily_runs(dt.date(2022, 1, 24), dt.date(2022, 1, 26))
    values = []
    for run in runs:
        reports = lines_as_of(spark, table, run)
        values.append({(r.location, r.date): r.incidence for r in us.state_incidence(reports, census, run).collect()})
    want = {
        (run.date(), *key, old[key], new[key])
        for run, old, new in zip(runs[1:], values, values[1:])
        for key in old.keys() & new.keys()
        if old[key] != new[key]
    }
    found = history.us_state_incidence_revisions(spark, sf0001, runs[0].date(), runs[-1].date()).collect()
    assert want and len(found) == len(want) and {tuple(r) for r in found} == want
    with pytest.raises(FeedError, match="missing"):
        history.us_state_incidence_revisions(spark, sf0001, dt.date(2022, 1, 26), dt.date(2022, 1, 28))


def test_archive_keeps_the_latest_run_in_any_order(spark, scratch):
    day = dt.date(2022, 1, 1)
    schema = "level string, location string, date date, incidence double"
    runs = {
        dt.date(2022, 1, 25): [("a", "X", day, 1.0), ("a", "x", day, 2.0), ("b", "X", day, 3.0)],
        dt.date(2022, 1, 26): [("a", "X", day, None), ("a", "x", day, 5.0)],
    }
    results = []
    for i, order in enumerate((sorted(runs), sorted(runs, reverse=True), [*sorted(runs), *sorted(runs)])):
        for run_date in order:
            history.merge_run(spark, f"{scratch}/{i}", spark.createDataFrame(runs[run_date], schema), run_date)
        results.append(Counter(map(tuple, history.read_archive(spark, f"{scratch}/{i}").collect())))
    first, second = sorted(runs)
    assert results[0] == Counter([("a", "X", day, None, second), ("a", "x", day, 5.0, second), ("b", "X", day, 3.0, first)])
    assert results[0] == results[1] == results[2]

    broken = spark.createDataFrame(runs[first], schema).withColumn("incidence", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        history.merge_run(spark, f"{scratch}/0", broken, dt.date(2022, 1, 27))
    assert Counter(map(tuple, history.read_archive(spark, f"{scratch}/0").collect())) == results[0]
