"""One incidence panel across all feeds, tagged by level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.plans import canada, mexico, us, world

LEVELS = ("country", "us_state", "us_county", "mx_municipality", "mx_state", "ca_province")


def incidence_panel(
    rates: DataFrame,
    reports: DataFrame,
    census: DataFrame,
    municipal: DataFrame,
    catalogue: DataFrame,
    provinces: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """The six location-level reports of one run, rows unchanged, tagged by
    ``level``; a label in two levels stays two rows."""
    parts = {
        "country": world.country_incidence(rates, as_of),
        "us_state": us.state_incidence(reports, census, as_of),
        "us_county": us.county_incidence(reports, census, as_of),
        "mx_municipality": mexico.municipality_incidence(municipal, catalogue, as_of),
        "mx_state": mexico.state_incidence(municipal, catalogue, as_of),
        "ca_province": canada.province_incidence(provinces, as_of),
    }
    out = None
    for level in LEVELS:
        part = parts[level].select(F.lit(level).alias("level"), "location", "date", "incidence")
        out = part if out is None else out.unionByName(part)
    return out
