"""National two-week rates: the country report and the reports derived
from it (latest World value, World series, look-back table).

The feed is long ``(date, location, rate)`` with rates per million.  A run
rescales to per 1,000, drops pseudo-locations, keeps the last 368 days,
collapses exactly repeated cells and fails on conflicting ones, all in one
partial aggregate, then rounds to 4 decimals.  Downstream reports read the
country report, never the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.dates import first_kept_date
from casewatch.functions.expressions import nan_to_null, rescale_rate, round_half_even
from casewatch.operators.checks import consistent_cells
from casewatch.operators.lookback import anchor_dates, collect_anchors, lookback_table
from casewatch.operators.order import ordered_positions
from casewatch.operators.panel import exclude_values, latest_record, trailing_days
from casewatch.operators.reshape import transpose_panel

# Locations of the feed that are not places: dropped from the country report.
EXCLUDED_LOCATIONS = ("International", "2020 Summer Olympics athletes & staff")
WORLD = "World"
# The country report keeps dates on or after as_of minus this many days.
RETENTION_DAYS = 368
# Rates in the feed are per this many inhabitants.
FEED_PER = 1_000_000
DIGITS = 4


def _typed(rates: DataFrame) -> DataFrame:
    return rates.select(
        F.col("location"),
        F.to_date("date", "yyyy-MM-dd").alias("date"),
        rescale_rate(nan_to_null("rate"), FEED_PER, multiply_first=True).alias("incidence"),
    )


def rates_long(rates: DataFrame) -> DataFrame:
    """Every feed row typed and rescaled, unrounded; exact copies once."""
    return _typed(rates).dropDuplicates(["location", "date", "incidence"])


def country_incidence(rates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per location and date from ``as_of`` minus 368 days: two-week cases
    per 1,000, rounded half to even at 4 decimals.  World is kept."""
    first = first_kept_date(as_of, RETENTION_DAYS, inclusive=True)
    rows = trailing_days(exclude_values(_typed(rates), "location", EXCLUDED_LOCATIONS), first)
    cells = consistent_cells(rows, ["location", "date"], "incidence", "national rate feed")
    return cells.select("location", "date", round_half_even("incidence", DIGITS).alias("incidence"))


def world_latest(report: DataFrame) -> DataFrame:
    """One row: World's value on the report's last date (over all
    locations), NULL if World's cell is blank there.  Empty input fails."""
    by_date = report.groupBy("date").agg(
        F.max(F.when(F.col("location") == F.lit(WORLD), F.col("incidence"))).alias("_world")
    )
    one = by_date.agg(F.max("date").alias("date"), F.max_by("_world", "date").alias("incidence"))
    checked = F.when(F.col("date").isNull(), F.raise_error(F.lit("national report is empty"))).otherwise(
        F.col("date")
    )
    return one.select(F.lit(WORLD).alias("location"), checked.cast("date").alias("date"), "incidence")


def world_history(report: DataFrame) -> DataFrame:
    """World's whole series: one row per date World has."""
    return report.where(F.col("location") == F.lit(WORLD)).select("date", "incidence")


def lookback_anchor_dates(report: DataFrame) -> DataFrame:
    return anchor_dates(report)


def country_lookback(report: DataFrame) -> DataFrame:
    """Each location (World included) at the nine look-back anchors."""
    anchors = collect_anchors(anchor_dates(report))
    return lookback_table(report, anchors).select("location", "slot", "anchor_date", "incidence")


def pinned_order(report: DataFrame) -> DataFrame:
    """The report with explicit positions: World first, then by location
    and date."""
    out = ordered_positions(report, "location", "date", first_value=WORLD)
    return out.select("position", "location", "date", "incidence")


def transposed(report: DataFrame) -> DataFrame:
    """Location rows, one column per date."""
    return transpose_panel(report)


def latest_all_locations(report: DataFrame) -> DataFrame:
    """Each location's last row, its value NULL if that cell is blank."""
    return latest_record(report, "location", ["incidence"])


def feed_cell_issues(rates: DataFrame) -> DataFrame:
    """Per location: blank cells, NaN cells (both over all rows, copies
    included) and dates holding two different present values."""
    value = nan_to_null("rate")
    per_cell = rates.groupBy("location", "date").agg(
        F.count(F.when(F.col("rate").isNull(), 1)).alias("_blank"),
        F.count(F.when(F.isnan("rate"), 1)).alias("_nan"),
        (F.min(value) != F.max(value)).alias("_conflict"),
    )
    return per_cell.groupBy("location").agg(
        F.sum("_blank").cast("long").alias("blank_cells"),
        F.sum("_nan").cast("long").alias("nan_cells"),
        F.count(F.when(F.col("_conflict"), 1)).cast("long").alias("conflicts"),
    )


def summary(report: DataFrame) -> DataFrame:
    """Latest World value, World series and look-back table of one country
    report, tagged ``latest``, ``history`` and ``lookback``."""
    latest = world_latest(report).select(
        F.lit("latest").alias("report"), "location", F.lit(None).cast("int").alias("slot"), "date", "incidence"
    )
    history = world_history(report).select(
        F.lit("history").alias("report"),
        F.lit(WORLD).alias("location"),
        F.lit(None).cast("int").alias("slot"),
        "date",
        "incidence",
    )
    lookback = country_lookback(report).select(
        F.lit("lookback").alias("report"), "location", "slot", F.col("anchor_date").alias("date"), "incidence"
    )
    return latest.unionByName(history).unionByName(lookback)
