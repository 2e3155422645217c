"""Incidence of every place for the next two weeks, learned from how past two weeks could have been foretold.

The dates of a level are cut into blocks of 14, counted back from the latest
one.  A block is forecast from older blocks alone, in several simple ways; the
way that had the least error in all older blocks, per level and day ahead, is
the one used.  Block 0 shows how well that works; block -1 is the future.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.config import DEFAULT_AS_OF
from casewatch.operators.panel import dealt
from casewatch.plans import jobs
from casewatch.sources.reports import publish_csv

DAYS = 14
PLACE = ("level", "location")
FUTURE = -1


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _ways() -> list[Column]:
    """Forecasts ``ahead`` days after the last of ``recent``, a place's last values.

    A correction of the counts stays in the incidence for two weeks; medians
    ignore it, the last value and its trend follow a clean feed faster.
    """
    last, recent = F.element_at("recent", -1), F.col("recent")
    half = F.greatest(F.floor(F.size(recent) / 2), F.lit(1)).cast("int")
    late, early = _median(F.slice(recent, -half, half)), _median(F.slice(recent, F.lit(1), half))
    slope = (late - early) / half
    trends = [start + slope * part * F.col("ahead") for part in (0.3, 0.6, 1.0) for start in (last, late)]
    return [F.greatest(way, F.lit(0.0)) for way in (_median(recent), late, last, *trends)]


def _calendar(known: DataFrame) -> DataFrame:
    """Each level's dates with their block and days ahead in it, and the 14 days after the last one."""
    dates = known.select("level", "date").distinct()
    back = F.row_number().over(Window.partitionBy("level").orderBy(F.desc("date"))) - 1
    past = dates.withColumn("back", back).select(
        "level", "date", F.floor(F.col("back") / DAYS).cast("int").alias("block"), (DAYS - F.col("back") % DAYS).alias("ahead")
    )
    ahead = F.explode(F.sequence(F.lit(1), F.lit(DAYS))).alias("ahead")
    future = dates.groupBy("level").agg(F.max("date").alias("last")).select("level", "last", ahead)
    return past.unionByName(future.select("level", F.date_add("last", F.col("ahead")).alias("date"), F.lit(FUTURE).alias("block"), "ahead"))


def _last_values(known: DataFrame) -> DataFrame:
    """Per place and block to forecast, the place's last 14 values before that block."""
    recent = Window.partitionBy(*PLACE).orderBy("date").rowsBetween(1 - DAYS, 0)
    ends = (
        known.withColumn("recent", F.collect_list("incidence").over(recent))
        .groupBy(*PLACE, "block")
        .agg(F.max_by("recent", "date").alias("recent"))
    )
    # A block's end serves all newer blocks up to the next one that holds a value.
    newer = F.coalesce(F.lag("block").over(Window.partitionBy(*PLACE).orderBy("block")), F.lit(FUTURE))
    served = ends.withColumn("newer", newer).where(F.col("block") > FUTURE)
    return served.select(*PLACE, "recent", F.explode(F.sequence("newer", F.col("block") - 1)).alias("block"))


def forecasts(panel: DataFrame) -> DataFrame:
    """Forecasts of the last 14 dates (``held_out``) and of the 14 days after them, from ``(level, location, date, incidence)``.

    Places without a value before the held-out dates have no forecast.
    ``incidence`` is the value that came, ``last`` the one known before; both
    are for judging the forecast.  Held-out forecasts use older rows only.
    """
    calendar = _calendar(panel)
    known = panel.where("incidence IS NOT NULL AND NOT isnan(incidence)")
    valued = dealt(known.join(F.broadcast(calendar), ["level", "date"]), PLACE, panel.count())
    ways = F.array(*_ways())
    tried = _last_values(valued).join(F.broadcast(calendar), ["level", "block"]).withColumn("ways", ways)
    came = valued.select(*PLACE, "date", "incidence")
    tried = tried.join(came, [*PLACE, "date"], "left")
    errors = (
        tried.where("block >= 0 AND incidence IS NOT NULL")
        .select("level", "ahead", "block", "incidence", F.posexplode("ways").alias("way", "forecast"))
        .groupBy("level", "ahead", "way", "block")
        .agg(F.sum(F.abs(F.col("forecast") - F.col("incidence"))).alias("error"))
    )
    targets = errors.sparkSession.createDataFrame([(FUTURE,), (0,)], "target int")
    summed = errors.join(F.broadcast(targets), F.col("block") > F.col("target")).groupBy("level", "ahead", "way", "target")
    best = (
        summed.agg(F.sum("error").alias("error"))
        .groupBy("level", "ahead", F.col("target").alias("block"))
        .agg(F.min(F.struct("error", "way"))["way"].alias("way"))
    )
    known_before = valued.where("block > 0").select(*PLACE).distinct()
    chosen = tried.where("block <= 0").join(F.broadcast(best), ["level", "ahead", "block"], "left").join(known_before, list(PLACE))
    return chosen.select(
        *PLACE,
        "date",
        (F.col("block") == 0).alias("held_out"),
        F.get("ways", F.coalesce("way", F.lit(0))).alias("forecast"),
        "incidence",
        F.element_at("recent", -1).alias("last"),
    )


def forecast_errors(judged: DataFrame) -> DataFrame:
    """Mean absolute error on the held-out dates beside that of repeating the last value, per level and over all (NULL)."""
    off = lambda guess: F.avg(F.abs(F.col(guess) - F.col("incidence")))
    held_out = judged.where("held_out AND incidence IS NOT NULL")
    return held_out.rollup("level").agg(
        F.count("*").alias("values"), off("forecast").alias("error"), off("last").alias("error_of_last_value")
    )


def incidence_forecast_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Forecasts for the places of all feeds, published as one CSV with their errors in another."""
    out = out or jobs.default_output(spark)
    run = f"{jobs.new_version(out, as_of)}/forecasts"
    judged = jobs.store(forecasts(jobs.common_incidence_panel(spark, tables_dir, as_of, out)), f"{run}/judged")
    rows = judged.select(*PLACE, "date", "held_out", "forecast")
    publish_csv(rows, f"{run}/csv", [*PLACE, "date"])
    publish_csv(forecast_errors(judged), f"{run}/errors", ["level"])
    jobs.record_version(spark, out, as_of, "forecasts", run)
    return rows
