"""Forecasts: better than repeating the last value, blind to the dates they are judged on, and whole for odd places."""

import datetime as dt
import math

from pyspark.sql import functions as F

from casewatch.plans import forecasts
from casewatch.plans.from_tables import common_incidence_panel_rows

START = dt.date(2021, 1, 1)


def _panel(spark, places):
    """Panel rows of made-up places, given as ``name: {day number: value}``."""
    rows = [("a", name, START + dt.timedelta(days=day), value) for name, days in places.items() for day, value in days.items()]
    return spark.createDataFrame(rows, "level string, location string, date date, incidence double")


def test_better_than_the_last_value(spark, sf001, scratch):
    common_incidence_panel_rows(spark, sf001).write.parquet(f"{scratch}/panel")
    judged = forecasts.forecasts(spark.read.parquet(f"{scratch}/panel"))
    overall = forecasts.forecast_errors(judged).where("level IS NULL").first()
    assert overall["values"] > 1000 and overall.error < 0.95 * overall.error_of_last_value


def test_held_out_values_do_not_matter(spark):
    places = {name: {day: 5 + i + math.sin(day / 9) for day in range(100)} for i, name in enumerate("xyz")}
    changed = {name: {day: v if day < 86 else None if day % 2 else 1e6 for day, v in days.items()} for name, days in places.items()}
    held_out = lambda p: {(r.location, r.date): r.forecast for r in forecasts.forecasts(_panel(spark, p)).where("held_out").collect()}
    got = held_out(places)
    assert len(got) == 3 * 14 and got == held_out(changed)


def test_every_place_known_before_gets_all_dates(spark):
    places = {
        "steady": {day: 2.0 for day in range(60)},
        "stopped early": {day: 3.0 for day in range(5)},
        "one value": {10: 4.0},
        "blank": {day: None for day in range(60)},
        "no number": {10: float("nan"), 11: 1.0},
        "too new": {day: 1.0 for day in range(50, 60)},
    }
    rows = forecasts.forecasts(_panel(spark, places)).collect()
    days = {name: sorted((r.date - START).days for r in rows if r.location == name) for name in places}
    known = ("steady", "stopped early", "one value", "no number")
    assert days == {name: list(range(46, 74)) if name in known else [] for name in places}
    assert all(r.held_out == ((r.date - START).days < 60) for r in rows)
    assert {r.location: r.forecast for r in rows} == {"steady": 2.0, "stopped early": 3.0, "one value": 4.0, "no number": 1.0}


def test_short_and_empty_panels(spark):
    short = _panel(spark, {"x": {day: float(day) for day in range(15)}})
    assert {r.forecast for r in forecasts.forecasts(short).where(F.col("held_out")).collect()} == {0.0}
    assert forecasts.forecasts(short.limit(0)).count() == 0
