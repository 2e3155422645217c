"""Alarm spells: how long a place's incidence stayed at or above a level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.config import DEFAULT_AS_OF
from casewatch.operators.panel import dealt
from casewatch.plans import jobs
from casewatch.sources.reports import publish_csv

PLACE = ("level", "location")


def alarm_spells(panel: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Unbroken series of values at or above ``threshold``, for each place of ``(level, location, date, incidence)``.

    Dates without a row or value neither break a spell nor count.  Returns the
    spell's first and last date, its number of dates, its highest value and the
    first date with it, and whether it holds the place's last value.
    """
    known = dealt(panel.where("incidence IS NOT NULL AND NOT isnan(incidence)"), PLACE, panel.count())
    by_date = Window.partitionBy(*PLACE).orderBy("date")
    # Values below the level part the spells, so their count so far names a spell.
    marked = known.select(
        *PLACE,
        "date",
        "incidence",
        F.count_if(F.col("incidence") < threshold).over(by_date).alias("spell"),
        F.lead("date").over(by_date).isNull().alias("is_last"),
    )
    return (
        marked.where(F.col("incidence") >= threshold)
        .groupBy(*PLACE, "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("dates"),
            F.max("incidence").alias("peak"),
            F.min_by("date", F.struct(-F.col("incidence"), "date")).alias("peak_date"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .drop("spell")
    )


def incidence_alarm_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, threshold: float = 2.0, out: str | None = None
) -> DataFrame:
    """The alarm spells of all feeds, published as one CSV."""
    out = out or jobs.default_output(spark)
    run = f"{jobs.new_version(out, as_of)}/alarms"
    spells = jobs.store(alarm_spells(jobs.common_incidence_panel(spark, tables_dir, as_of, out), threshold), f"{run}/rows")
    publish_csv(spells, f"{run}/csv", [*PLACE, "start_date"])
    jobs.record_version(spark, out, as_of, "alarms", run)
    return spells
