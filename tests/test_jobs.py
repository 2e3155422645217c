"""The combined jobs give the rows of the single reports, and failures stay where they belong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casewatch.plans import from_tables, jobs

AS_OF = dt.datetime(2022, 1, 26, 12, 0)
FEEDS = ("country_rates", "county_reports", "county_population", "municipal_daily", "state_codes", "province_rates")
REPORTS = {
    "country": "country_incidence",
    "world_history": "world_history",
    "us_state": "us_state_incidence",
    "us_county": "us_county_incidence",
    "mx_municipality": "mx_municipality_incidence",
    "mx_state": "mx_state_incidence",
    "ca_province": "ca_province_incidence",
}


def _same(found, expected) -> bool:
    return found.count() == expected.count() and found.exceptAll(expected).count() == 0


def test_the_daily_refresh_holds_every_single_report(spark, sf0001, scratch):
    result = jobs.daily_refresh_all(spark, sf0001, AS_OF, out=scratch)
    assert {r.report for r in result.select("report").distinct().collect()} == set(jobs.REFRESH_REPORTS)
    for report, name in REPORTS.items():
        expected = getattr(from_tables, name)(spark, sf0001)
        assert _same(result.where(F.col("report") == report).select(expected.columns), expected), report
    lookback = from_tables.country_lookback(spark, sf0001).withColumnRenamed("anchor_date", "date")
    assert _same(result.where("report = 'country_lookback'").select(lookback.columns), lookback)


def test_a_short_history_and_a_missing_file_fail_only_their_reports(spark, sf0001, scratch):
    for feed in FEEDS:
        table = spark.read.parquet(f"{sf0001}/{feed}.parquet")
        if feed == "country_rates":
            table = table.where(F.to_date("date") > "2022-01-10")
        if feed == "county_reports":
            table = table.where("source_file NOT LIKE '%01-05-2022%'")
        table.write.parquet(f"{scratch}/feeds/{feed}.parquet")
    result = jobs.daily_refresh_all(spark, f"{scratch}/feeds", AS_OF, out=scratch)
    status = {r.report: r.status for r in jobs.read_status(spark, scratch, AS_OF).collect()}
    failed = {"country_lookback", "us_state", "us_county"}
    assert status == {name: "failed" if name in failed else "ok" for name in jobs.REFRESH_REPORTS}
    assert {r.report for r in result.select("report").distinct().collect()} == set(jobs.REFRESH_REPORTS) - failed


@pytest.mark.parametrize("name", ["mx_cumulative_panel", "mx_state_incidence"])
def test_an_unknown_state_code_fails(spark, sf0001, scratch, name):
    for feed in ("municipal_daily", "state_codes"):
        table = spark.read.parquet(f"{sf0001}/{feed}.parquet")
        table.where("code <> 1" if feed == "state_codes" else "true").write.parquet(f"{scratch}/{feed}.parquet")
    with pytest.raises(Exception):
        getattr(from_tables, name)(spark, scratch).collect()


@pytest.mark.parametrize("name", ["country_incidence", "lookback_anchor_dates"])
def test_two_values_for_one_cell_fail(spark, sf0001, scratch, name):
    rates = spark.read.parquet(f"{sf0001}/country_rates.parquet")
    one = rates.where("location = 'World' AND rate > 0 AND to_date(date) = '2022-01-12'").limit(1)
    assert one.count() == 1
    rates.unionByName(one.withColumn("rate", F.col("rate") + 1)).write.parquet(f"{scratch}/country_rates.parquet")
    with pytest.raises(Exception):
        getattr(from_tables, name)(spark, scratch).collect()
