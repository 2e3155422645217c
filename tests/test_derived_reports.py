"""Reports with no SQL statement, each checked against a brute-force
composition of reports that are checked elsewhere, or as an exact round
trip."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from casewatch.plans import from_tables, jobs, mexico_sql, us, world
from casewatch.sources.tables import read_table
from oracle import diff


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_backfill_equals_each_run(spark, sf001):
    first, last = dt.date(2022, 1, 20), dt.date(2022, 1, 23)
    got = _rows(from_tables.us_state_incidence_backfill(spark, sf001, first, last))
    reports = read_table(spark, sf001, "county_reports")
    census = read_table(spark, sf001, "county_population")
    want = Counter()
    day = first
    while day <= last:
        run = us.state_incidence(reports, census, dt.datetime.combine(day, dt.time(12, 0)))
        want += _rows(run.select(F.lit(day).alias("as_of_date"), "location", "date", "incidence"))
        day += dt.timedelta(days=1)
    assert got == want


def test_transposed_round_trip(spark, sf001):
    report = from_tables.country_incidence(spark, sf001)
    wide = from_tables.world_panel_transposed(spark, sf001)
    days = [c for c in wide.columns if c != "location"]
    assert days == sorted(days)
    back = {}
    for r in wide.collect():
        for d in days:
            back[(r["location"], dt.date.fromisoformat(d))] = r[d]
    rows = report.collect()
    assert len({r["location"] for r in rows}) == wide.count()
    for r in rows:
        assert back[(r["location"], r["date"])] == r["incidence"]
    present = {(r["location"], r["date"]) for r in rows}
    assert all(v is None for k, v in back.items() if k not in present)


def test_common_panel_is_the_six_reports(spark, sf001):
    got = _rows(from_tables.common_incidence_panel_rows(spark, sf001))
    parts = {
        "country": from_tables.country_incidence(spark, sf001),
        "us_state": from_tables.us_state_incidence(spark, sf001),
        "us_county": from_tables.us_county_incidence(spark, sf001),
        "mx_municipality": from_tables.mx_municipality_incidence(spark, sf001),
        "mx_state": from_tables.mx_state_incidence(spark, sf001),
        "ca_province": from_tables.ca_province_incidence(spark, sf001),
    }
    want = Counter()
    for level, df in parts.items():
        want += _rows(df.select(F.lit(level).alias("level"), "location", "date", "incidence"))
    assert got == want


def test_written_common_panel_equals_rows(spark, sf0001, scratch):
    got = _rows(jobs.common_incidence_panel(spark, sf0001, out=scratch))
    assert got == _rows(from_tables.common_incidence_panel_rows(spark, sf0001))


def test_summary_from_published_equals_direct(spark, sf001, scratch):
    got = jobs.world_summary_from_published(spark, sf001, out=scratch).collect()
    report = from_tables.country_incidence(spark, sf001)
    latest = world.world_latest(report).collect()
    history = world.world_history(report).collect()
    lookback = world.country_lookback(report).collect()
    by_report = {}
    for r in got:
        by_report.setdefault(r["report"], []).append(r)
    assert [(r["date"], r["incidence"]) for r in by_report["latest"]] == [(r["date"], r["incidence"]) for r in latest]
    assert sorted((r["date"], r["incidence"]) for r in by_report["history"]) == sorted(
        (r["date"], r["incidence"]) for r in history
    )
    direct = {(r["location"], r["slot"]): (r["anchor_date"], r["incidence"]) for r in lookback}
    published = {(r["location"], r["slot"]): (r["date"], r["incidence"]) for r in by_report["lookback"]}
    assert direct.keys() == published.keys()
    for k, (d, v) in direct.items():
        assert published[k] == (d, v)


def test_wide_report_publish_round_trip(spark, sf001):
    back = jobs.wide_report_publish(spark, sf001).collect()
    report = {(r["location"], r["date"]): r["incidence"] for r in from_tables.us_state_incidence(spark, sf001).collect()}
    read = {(r["location"], r["date"]): r["incidence"] for r in back}
    assert len(back) == len(read)
    for k, v in report.items():
        assert read[k] == v
    assert all(v is None for k, v in read.items() if k not in report)


def test_panel_merge_matches_sql(spark, sf001, scratch):
    panel = jobs.mx_snapshot_panel_merge(spark, sf001, panel_dir=scratch)
    assert diff(panel, sf001, mexico_sql.MX_SNAPSHOT_PANEL_MERGE) is None


def test_panel_merge_reapplying_a_snapshot_changes_nothing(spark, sf0001, scratch):
    first = _rows(jobs.mx_snapshot_panel_merge(spark, sf0001, panel_dir=scratch))
    again = _rows(jobs.mx_snapshot_panel_merge(spark, sf0001, panel_dir=scratch))
    assert first == again


def test_panel_merge_takes_late_snapshots_in_one_version(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "municipal_daily")
    newest = feed.agg(F.max("snapshot")).first()[0]
    jobs.merge_new_snapshots(feed.where(F.col("snapshot") == newest), scratch)
    late = _rows(jobs.merge_new_snapshots(feed, scratch))
    assert late == _rows(jobs.mx_snapshot_panel_merge(spark, sf0001, panel_dir=f"{scratch}/at-once"))
    assert spark.read.parquet(f"{scratch}/_applied").select("version").distinct().count() == 2


def test_lines_are_not_repeated_for_the_runs_that_see_them(spark):
    """Invented lines of one key: its code changes, and each run sees only the files of its own range."""
    one, two = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
    rows = [(one, 5.0, 1, [one]), (two, 7.0, 2, [one, two]), (two, 7.0, 2, [one, two]), (two, None, 3, [one, two])]
    schema = "report_date date, fips double, confirmed long, runs array<date>"
    lines = spark.createDataFrame(rows, schema).selectExpr("*", "'k' AS combined_key", "'s' AS province_state", "'a' AS admin2")
    found = us.coded_lines(lines).select("fips_filled", "confirmed", "lines", "runs").collect()
    assert sorted(tuple(r) for r in found) == [
        (5, 1, 1, [one]), (5, 3, 1, [one]), (7, 2, 1, [one, two]), (7, 2, 1, [one, two]), (7, 3, 1, [two])
    ]
