"""Run-date bounds, snapshot choice and look-back anchors."""

import datetime as dt

import pytest

from casewatch.functions.dates import first_kept_date, report_file_dates, snapshot_key
from casewatch.operators.lookback import anchor_dates, collect_anchors, lookback_table
from casewatch.plans import canada, mexico, us, world


def test_date_bounds():
    as_of = dt.datetime(2021, 10, 15, 12, 0)
    assert report_file_dates(as_of) == (dt.date(2020, 9, 26), dt.date(2021, 10, 13))
    assert first_kept_date(as_of, us.RETENTION_DAYS, inclusive=False) == dt.date(2020, 10, 12)
    assert first_kept_date(as_of, world.RETENTION_DAYS, inclusive=True) == dt.date(2020, 10, 13)
    assert first_kept_date(as_of, canada.RETENTION_DAYS, inclusive=False) == dt.date(2020, 10, 13)
    assert first_kept_date(as_of, mexico.RETENTION_DAYS, inclusive=False) == dt.date(2020, 10, 14)
    midnight = dt.datetime(2021, 10, 15)
    assert first_kept_date(midnight, world.RETENTION_DAYS, inclusive=True) == dt.date(2020, 10, 12)
    assert first_kept_date(midnight, canada.RETENTION_DAYS, inclusive=False) == dt.date(2020, 10, 13)


def test_snapshot_cutoff():
    assert snapshot_key(dt.datetime(2021, 10, 15, 20, 59, 59)) == "20211014"
    assert snapshot_key(dt.datetime(2021, 10, 15, 21, 0, 0)) == "20211015"
    assert snapshot_key(dt.datetime(2022, 1, 26, 12, 0)) == "20220125"


def _dates_frame(spark, n, last=dt.date(2021, 3, 31)):
    days = [last - dt.timedelta(days=i) for i in range(n)]
    return spark.createDataFrame([("x", d, float(i)) for i, d in enumerate(days)], "location string, date date, incidence double")


def _anchors(spark, n):
    rows = anchor_dates(_dates_frame(spark, n)).orderBy("slot").collect()
    return [r["anchor_date"] for r in rows], {r["branch"] for r in rows}


D = dt.date


def test_calendar_anchors(spark):
    dates, branch = _anchors(spark, 367)
    assert branch == {"calendar"}
    assert dates == [
        D(2020, 3, 31), D(2020, 6, 30), D(2020, 9, 30), D(2020, 12, 31), D(2021, 1, 31), D(2021, 2, 28),
        D(2021, 3, 17), D(2021, 3, 24), D(2021, 3, 31),
    ]


def test_fallback_anchors(spark):
    dates, branch = _anchors(spark, 300)
    assert branch == {"fallback"}
    assert dates == [
        D(2020, 6, 5), D(2020, 7, 4), D(2020, 10, 2), D(2020, 12, 31), D(2021, 1, 30), D(2021, 3, 1),
        D(2021, 3, 17), D(2021, 3, 24), D(2021, 3, 31),
    ]
    dates, _ = _anchors(spark, 271)
    assert dates[0] == dates[1] == D(2020, 7, 4)


def test_short_history_fails(spark):
    with pytest.raises(Exception, match="271"):
        anchor_dates(_dates_frame(spark, 270)).collect()
    with pytest.raises(Exception, match="15"):
        anchor_dates(_dates_frame(spark, 14)).collect()


def test_lookback_table_keeps_every_location(spark):
    report = _dates_frame(spark, 367).unionByName(
        spark.createDataFrame([("y", D(2019, 1, 1), 5.0)], "location string, date date, incidence double")
    )
    anchors = collect_anchors(anchor_dates(_dates_frame(spark, 367)))
    table = lookback_table(report, anchors)
    got = {(r["location"], r["slot"]): r["incidence"] for r in table.collect()}
    assert len(got) == 18
    assert all(got[("y", s)] is None for s in range(1, 10))
    assert got[("x", 9)] == 0.0 and got[("x", 8)] == 7.0
