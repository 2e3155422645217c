"""Publishing: reports of any width, and versions that survive stopped and repeated runs."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch.plans import from_tables, jobs, published
from casewatch.sources.files import scan_daily_files
from casewatch.sources.reports import publish_wide_csv, read_wide_report

AS_OF = dt.datetime(2022, 1, 26, 12, 0)


def test_a_report_of_10001_locations_is_published_and_read_back(spark, scratch):
    report = spark.range(10_001).select(
        F.concat(F.lit('Place "'), F.format_string("%05d", "id"), F.lit('", X')).alias("location"),
        F.to_date(F.lit("2022-01-01")).alias("date"),
        (F.col("id") / 8).alias("incidence"),
    )
    publish_wide_csv(report, f"{scratch}/wide")
    header, line = spark.read.option("lineSep", "\n").text(f"{scratch}/wide").collect()
    assert header[0].startswith('date,"Place ""00000"", X","Place ""00001"", X"')
    assert line[0].startswith("2022-01-01,0.0,0.125,") and line[0].count(",") == 10_001
    back = read_wide_report(spark, f"{scratch}/wide")
    assert back.count() == 10_001 and back.exceptAll(report).count() == 0


def test_a_narrow_report_reads_back_in_full(spark, scratch):
    rows = [("b", dt.date(2022, 1, 1), 1.5), ('a "x", y', dt.date(2022, 1, 1), 2.0), ("b", dt.date(2022, 1, 2), None)]
    rows += [("B.", dt.date(2022, 1, 2), 1e-5), ("two\nlines", dt.date(2022, 1, 3), -3.0)]
    publish_wide_csv(spark.createDataFrame(rows, "location string, date date, incidence double"), f"{scratch}/narrow")
    found = {(r.location, r.date): r.incidence for r in read_wide_report(spark, f"{scratch}/narrow").collect()}
    assert found == {(a, b): c for a, b, c in rows}


def test_a_large_report_is_split_between_rows(spark, scratch):
    places = spark.createDataFrame([("a",), ('b "x", y',), ("c",)], "location string")
    days = spark.range(10).select(F.date_add(F.lit(dt.date(2021, 12, 28)), F.col("id").cast("int")).alias("date"), (F.col("id") / 4).alias("incidence"))
    report = days.crossJoin(places).select("location", "date", "incidence")
    publish_wide_csv(report, f"{scratch}/split", cells_per_file=9)
    files = [path.read_text().splitlines() for path in sorted(pathlib.Path(f"{scratch}/split").glob("part-*"))]
    assert [len(lines) for lines in files] == [4, 4, 4, 2]
    assert {lines[0] for lines in files} == {'date,a,"b ""x"", y",c'}
    dates = [line[:10] for lines in files for line in lines[1:]]
    assert dates == sorted(set(dates)) and len(dates) == 10
    back = read_wide_report(spark, f"{scratch}/split")
    assert back.count() == 30 and back.exceptAll(report).count() == 0


def test_a_daily_file_with_more_than_64_fields(spark, scratch):
    names = [f"c{i}" for i in range(80)] + ["FIPS", "Confirmed"]
    spark.createDataFrame([(",".join(names),), (",".join(["0"] * 80 + ["17", "5"]),)], "value string").coalesce(1).write.text(scratch + "/t")
    found = scan_daily_files(
        spark, [scratch + "/t"], {"FIPS": T.DoubleType(), "Confirmed": T.LongType()}, "FIPS", date_pattern=r"(zz)?", date_format="yyyy"
    )
    assert found.select("FIPS", "Confirmed").collect() == [(17.0, 5)]


def test_a_stopped_rerun_leaves_the_version_before_it(spark, sf0001, scratch, monkeypatch):
    first = jobs.world_incidence_job(spark, sf0001, AS_OF, out=scratch)
    before, folder = first.count(), jobs.latest_version(spark, scratch, AS_OF, "world")

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "publish_lookback", stopped)
        with pytest.raises(RuntimeError):
            jobs.world_incidence_job(spark, sf0001, AS_OF, out=scratch)
    assert jobs.latest_version(spark, scratch, AS_OF, "world") == folder
    assert spark.read.parquet(f"{folder}/incidence/rows").count() == from_tables.country_incidence(spark, sf0001).count()
    jobs.world_incidence_job(spark, sf0001, AS_OF, out=scratch)
    assert jobs.latest_version(spark, scratch, AS_OF, "world") != folder
    assert first.count() == before


@pytest.mark.parametrize(
    "name",
    ["country_incidence", "us_state_incidence", "us_county_incidence", "mx_municipality_incidence", "mx_state_incidence", "ca_province_incidence"],
)
def test_a_report_published_on_its_own(spark, sf0001, scratch, name):
    expected = getattr(from_tables, name)(spark, sf0001)
    rows = getattr(published, name)(spark, sf0001, AS_OF, out=scratch)
    assert rows.columns == ["location", "date", "incidence"]
    assert rows.count() == expected.count() and rows.exceptAll(expected).count() == 0
    csv = f"{jobs.latest_version(spark, scratch, AS_OF, name)}/{name}/csv"
    lines = [r[0] for r in spark.read.text(csv).collect()]
    days = [line[:10] for line in lines[1:]]
    assert lines[0].startswith("date,") and days == sorted(set(days))
    back = read_wide_report(spark, csv)
    assert back.count() == rows.count() and back.exceptAll(rows).count() == 0


def test_the_reports_on_the_world_published_on_their_own(spark, sf0001, scratch):
    latest = published.world_latest(spark, sf0001, AS_OF, out=scratch).collect()
    assert latest == from_tables.world_latest(spark, sf0001).collect()
    folder = jobs.latest_version(spark, scratch, AS_OF, "world_latest")
    assert [r[0] for r in spark.read.text(f"{folder}/world_latest/csv").collect()] == [
        "date,World", f"{latest[0].date},{latest[0].incidence}"
    ]
    history = published.world_history(spark, sf0001, AS_OF, out=scratch)
    assert history.exceptAll(from_tables.world_history(spark, sf0001)).count() == 0
    folder = jobs.latest_version(spark, scratch, AS_OF, "world_history")
    assert spark.read.text(f"{folder}/world_history/csv").count() == history.count() + 1
    table = published.country_lookback(spark, sf0001, AS_OF, out=scratch)
    assert table.count() > 0 and table.exceptAll(from_tables.country_lookback(spark, sf0001)).count() == 0
    folder = jobs.latest_version(spark, scratch, AS_OF, "country_lookback")
    assert spark.read.text(f"{folder}/country_lookback/csv").count() == table.count() // 9 + 1


def test_a_date_without_world_stays_absent_in_the_published_report(spark, sf0001, scratch):
    rates = spark.read.parquet(f"{sf0001}/country_rates.parquet")
    gap = (F.col("location") == "World") & (F.to_date("date") == "2021-10-05")
    rates.where(~gap).write.parquet(f"{scratch}/feeds/country_rates.parquet")
    summary = jobs.world_summary_from_published(spark, f"{scratch}/feeds", AS_OF, out=scratch)
    expected = from_tables.world_history(spark, f"{scratch}/feeds")
    history = summary.where("report = 'history'").select("date", "incidence")
    assert history.count() == expected.count() and history.exceptAll(expected).count() == 0
