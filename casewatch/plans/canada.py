"""Provincial feed: published two-week rates per 100,000, rescaled.

The pivot of a wide report cannot hold two values for one province and
date, so any repeated pair in the feed fails the job before the report is
computed (a pre-flight pass over two columns).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.dates import first_kept_date
from casewatch.functions.expressions import location_label, nan_to_null, rescale_rate
from casewatch.operators.checks import require_no_rows
from casewatch.operators.panel import exclude_values, trailing_days

# Feed rows that are not provinces.
EXCLUDED_NAMES = ("Canada", "Repatriated travellers")
COUNTRY_SUFFIX = "Canada"
# The provincial report keeps dates after as_of minus this many days.
RETENTION_DAYS = 368
FEED_PER = 100_000


def repeated_cells(feed: DataFrame) -> DataFrame:
    """Province name and date pairs delivered more than once: how many rows,
    and how many distinct two-week rates among them."""
    out = feed.groupBy("prname", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ratetotal_last14").alias("values")
    )
    return out.where(F.col("rows") >= 2).select(
        "prname", "date", F.col("rows").cast("long"), F.col("values").cast("long")
    )


def rates_long(feed: DataFrame) -> DataFrame:
    """Every province and date, rescaled to per 1,000, without a date limit;
    a repeated province/date fails the job."""
    provinces = exclude_values(feed, "prname", EXCLUDED_NAMES)
    require_no_rows(
        repeated_cells(provinces.select("prname", "date", "ratetotal_last14")).select("prname", "date"),
        "provincial feed repeats a province and date",
    )
    return provinces.select(
        location_label(F.col("prname"), f", {COUNTRY_SUFFIX}").alias("location"),
        F.to_date("date", "yyyy-MM-dd").alias("date"),
        rescale_rate(nan_to_null("ratetotal_last14"), FEED_PER, multiply_first=False).alias("incidence"),
    )


def province_incidence(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per province and date after ``as_of`` minus 368 days."""
    first = first_kept_date(as_of, RETENTION_DAYS, inclusive=False)
    return trailing_days(rates_long(feed), first)
