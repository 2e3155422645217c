"""Longer tables are worked on by more tasks, not by larger ones.  All counts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from casewatch.operators import panel as panels
from casewatch.plans import alarms, forecasts, history, us
from casewatch.sources.reports import publish_wide_csv
from casewatch.streaming import incidence

PLACES, DAYS = 60, 30
AS_OF = dt.datetime(2022, 1, 26, 12, 0)


@pytest.fixture()
def small_tasks(spark, monkeypatch) -> int:
    """Tasks of 30 rows; returns more tasks than a short table would get."""
    monkeypatch.setattr(panels, "ROWS_PER_TASK", 30)
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))) + 1


def _cells(spark):
    cells = spark.range(PLACES * DAYS).select((F.col("id") % PLACES).cast("int").alias("place"), F.floor(F.col("id") / PLACES).cast("int").alias("day"))
    return cells.withColumn("date", F.date_add(F.lit(dt.date(2021, 12, 20)), F.col("day")))


def _panel(spark):
    return _cells(spark).select(
        F.format_string("level %d", F.col("place") % 2).alias("level"),
        F.format_string("p%d", "place").alias("location"),
        "date",
        (F.col("day") % 5).cast("double").alias("incidence"),
    )


def _lines(spark):
    return _cells(spark).selectExpr(
        "date AS report_date", "double(10000000 + place) AS fips", "concat('c', place) AS admin2", "'s' AS province_state", "'US' AS country_region",
        "concat('c', place, ', s, US') AS combined_key", "0D AS lat", "0D AS long_", "bigint(day * place) AS confirmed",
    )


def _census(spark):
    return spark.range(PLACES).selectExpr("concat('c', id, ' County, s') AS name", "'1000' AS pop", "'01' AS state", "lpad(id, 7, '0') AS county")


def test_county_reports_get_more_tasks_with_more_lines(spark, small_tasks):
    report = us.county_incidence_all_dates(_lines(spark), _census(spark))
    assert report.rdd.getNumPartitions() > small_tasks
    values = {(r.location, r.date): r.incidence for r in report.collect()}
    assert len(values) == PLACES * DAYS
    assert values["c7, s, US", dt.date(2022, 1, 18)] == 13 * 7 and values["c7, s, US", dt.date(2021, 12, 20)] is None


def test_alarm_spells_get_more_tasks_with_more_rows(spark, small_tasks):
    spells = alarms.alarm_spells(_panel(spark), threshold=4.0)
    assert spells.rdd.getNumPartitions() > small_tasks
    assert spells.count() == PLACES * DAYS // 5


def test_forecasts_get_more_tasks_with_more_rows(spark, small_tasks):
    plan = forecasts.forecasts(_panel(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert f", {PLACES * DAYS // 30 + 1}" in "".join(line for line in plan.splitlines() if "RepartitionByExpression" in line)


def test_a_merged_archive_gets_more_tasks_with_more_rows(spark, small_tasks, scratch):
    for run in (dt.date(2022, 1, 25), dt.date(2022, 1, 26)):
        history.merge_run(spark, scratch, _panel(spark), run)
    archive = history.read_archive(spark, scratch)
    assert len(archive.inputFiles()) > small_tasks
    assert archive.count() == PLACES * DAYS and archive.where("run_date = DATE'2022-01-26'").count() == PLACES * DAYS


def test_a_published_report_has_files_of_bounded_size(spark, scratch):
    days = spark.range(2001).select(F.date_add(F.lit(dt.date(2016, 1, 1)), F.col("id").cast("int")).alias("date"))
    places = spark.range(2001).select(F.format_string("p%04d", "id").alias("location"), F.lit(1.0).alias("incidence"))
    publish_wide_csv(days.crossJoin(places), scratch + "/wide")
    files = [path.read_text().splitlines() for path in sorted(pathlib.Path(scratch, "wide").glob("part-*"))]
    assert [len(lines) for lines in files] == [2001, 2]


def test_a_stream_writes_one_file_per_bucket(spark, scratch):
    incidence.update_report(spark, _lines(spark), 0, scratch, _census(spark), AS_OF, "county")
    buckets = list(pathlib.Path(scratch, "report").glob("bucket=*"))
    assert len(buckets) > 20 and {len(list(bucket.glob("*.parquet"))) for bucket in buckets} == {1}
    assert incidence.read_report(spark, scratch).count() == PLACES * DAYS
