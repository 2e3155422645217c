"""Counties found by name, and counties seen together with those around them."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch.config import DEFAULT_AS_OF, fresh_dir
from casewatch.functions.dates import report_file_dates
from casewatch.functions.expressions import per_capita_rate
from casewatch.operators.panel import latest_record
from casewatch.plans import us
from casewatch.plans.jobs import store
from casewatch.sources.census import keyed_census
from casewatch.sources.county_reports import require_daily_files, us_lines
from casewatch.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
# The kind of county that a census name carries before its last comma.
COUNTY_KIND = r"(?U)(^|\s+)(County|Parish|Borough|city)(?=,[^,]*$)"


@F.pandas_udf(T.StringType())
def comparable_name(names: pd.Series) -> pd.Series:
    """Names that differ only in case, Unicode composition or the amount of white space become equal."""

    def comparable(name: str | None) -> str | None:
        if name is None:
            return None
        folded = unicodedata.normalize("NFD", name).casefold()
        return " ".join(unicodedata.normalize("NFC", folded).split())

    return names.map(comparable)


def codes_by_name(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per combined key that a run loses for want of a known code, the census county of the same name.

    ``matches`` counts the census counties that the names on the key's lost
    lines fit; the county is given only if there is exactly one.  A line without
    a county name stands for its whole state or territory.
    """
    first, last = report_file_dates(as_of)
    require_daily_files(reports, first, last)
    counties = keyed_census(census)
    lines = us_lines(reports, first, last, stamp=False).where("combined_key IS NOT NULL")
    # The same few names and codes return on every day.
    seen = us.with_filled_codes(lines.select("combined_key", "admin2", "province_state", "fips").distinct())
    codes = counties.select(F.col("fips").alias("fips_filled")).distinct().withColumn("known", F.lit(True))
    lost = seen.join(codes, "fips_filled", "left").where("known IS NULL")
    name = F.when(F.col("admin2").isNull(), F.col("province_state")).otherwise(
        F.concat("admin2", F.lit(", "), "province_state")
    )
    wanted = lost.select("combined_key", name.alias("name")).distinct()
    wanted = wanted.select("combined_key", comparable_name("name").alias("comparable"))
    named = counties.select(
        comparable_name(F.regexp_replace("name", COUNTY_KIND, "")).alias("comparable"),
        F.struct("fips", "name", "population").alias("county"),
    )
    found = wanted.join(named, "comparable", "left").groupBy("combined_key").agg(
        F.count_distinct("county.fips").alias("matches"), F.min("county").alias("county")
    )
    only = F.when(F.col("matches") == 1, F.col("county"))
    return found.select("combined_key", "matches", *(only[c].alias(c) for c in ("fips", "name", "population")))


def _cube(size: float) -> dict[str, Column]:
    """The cube of side ``size`` that a place on the unit sphere lies in."""
    lat, long = F.radians("lat"), F.radians("long_")
    axes = {"x": F.cos(lat) * F.cos(long), "y": F.cos(lat) * F.sin(long), "z": F.sin(lat)}
    return {name: F.floor(axis / size) for name, axis in axes.items()}


def _distance_km() -> Column:
    """Great-circle distance of the places ``lat, long_`` and ``other_lat, other_long``."""
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2)
    across = F.cos(F.radians("lat")) * F.cos(F.radians("other_lat")) * half("long_", "other_long")
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half("lat", "other_lat") + across)))


def with_area(places: DataFrame, measures: list[str], radius: float) -> DataFrame:
    """Per distinct place ``lat, long_``, the sums of ``measures`` over all rows at most ``radius`` km away, and their number.

    Places meet in cubes as wide as the radius, cut through the sphere:
    neighbours lie in the same or a touching cube, also over a pole or the 180th
    meridian.  Rows at one place are summed before they meet others.
    """
    sums = [F.sum(m).alias(m) for m in measures]
    # A little over the chord, so that rounding can't part two neighbours.
    size = 2 * math.sin(min(radius / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9) + 1e-9
    points = places.groupBy("lat", "long_").agg(F.count("*").alias("around"), *sums).withColumns(_cube(size))
    centres = points.select("lat", "long_", "x", "y", "z")
    for axis in "xyz":
        touching = F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)).alias(axis)
        centres = centres.select(*(c for c in centres.columns if c != axis), touching)
    others = points.withColumnsRenamed({"lat": "other_lat", "long_": "other_long"})
    near = centres.join(others, ["x", "y", "z"]).where(_distance_km() <= radius)
    return near.groupBy("lat", "long_").agg(F.sum("around").alias("around"), *sums)


def area_incidence(latest: DataFrame, lines: DataFrame, radius: float) -> DataFrame:
    """Incidence of each county together with all counties at most ``radius`` km away.

    ``latest`` holds one date's counties with ``last14`` and ``population``,
    ``lines`` the report lines of that date.  A county with lines at several
    places lies at the most southern, then most western one; counties without a
    place or value are left out.
    """
    placed = lines.where("lat IS NOT NULL AND long_ IS NOT NULL AND NOT isnan(lat) AND NOT isnan(long_)")
    first = placed.groupBy(F.col("combined_key").alias("location")).agg(F.min(F.struct("lat", "long_")).alias("place"))
    counties = latest.where("incidence IS NOT NULL").join(first, "location").select("*", "place.lat", "place.long_")
    area = with_area(counties, ["last14", "population"], radius)
    rated = area.select("lat", "long_", "around", per_capita_rate("last14", "population", multiply_first=False).alias("area_incidence"))
    together = counties.join(rated, ["lat", "long_"])
    return together.select("location", "date", "incidence", F.col("around").alias("counties"), "area_incidence")


def us_county_area_incidence(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, radius: float = 100.0
) -> DataFrame:
    """``area_incidence`` on the last date of the US county report."""
    reports = read_table(spark, tables_dir, "county_reports")
    detail = us.county_incidence_detail(reports, read_table(spark, tables_dir, "county_population"), as_of)
    latest = store(latest_record(detail, "location", ["incidence", "last14", "population"]), f"{fresh_dir(spark, 'areas')}/latest")
    last = latest.agg(F.max("date")).first()[0] or report_file_dates(as_of)[1]
    return area_incidence(latest.where(F.col("date") == F.lit(last)), us_lines(reports, last, last, stamp=False), radius)


def us_county_codes_by_name(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``codes_by_name`` for the files of one run."""
    return codes_by_name(read_table(spark, tables_dir, "county_reports"), read_table(spark, tables_dir, "county_population"), as_of)
