"""Each report on its own: computed, published as CSV and returned as rows.

Every function takes ``(spark, tables_dir)``, the run time ``as_of`` and an
output folder ``out``, writes a new version below it (see ``jobs``) and returns
the stored rows.  ``from_tables`` has the same reports without any output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casewatch.config import DEFAULT_AS_OF
from casewatch.plans import jobs
from casewatch.sources.tables import read_table


def _publish(
    spark: SparkSession,
    tables_dir: str,
    feeds: tuple[str, ...],
    reports: Callable[..., None],
    names: dict[str, str],
    as_of: dt.datetime,
    out: str | None,
) -> DataFrame:
    """Runs the steps in ``names``, the last of which is the wanted report."""
    name = list(names.values())[-1]
    out = out or jobs.default_output(spark)
    run = jobs.new_version(out, as_of)
    runner = jobs.ReportRunner()
    reports(spark, *[read_table(spark, tables_dir, feed) for feed in feeds], run, as_of, runner, names)
    jobs.raise_failures(runner)
    jobs.write_status(spark, run, runner.status)
    jobs.record_version(spark, out, as_of, name, run)
    return spark.read.parquet(f"{run}/{name}/rows")


def _world(spark: SparkSession, tables_dir: str, names: dict[str, str], as_of: dt.datetime, out: str | None) -> DataFrame:
    names = {"country": "country_incidence"} | names
    return _publish(spark, tables_dir, ("country_rates",), jobs.world_reports, names, as_of, out)


def country_incidence(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Two-week cases per 1,000 of every location, one column each."""
    return _world(spark, tables_dir, {}, as_of, out)


def world_latest(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """World's value on the last date of the country report."""
    return _world(spark, tables_dir, {"latest": "world_latest"}, as_of, out)


def world_history(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """World's whole series in the country report."""
    return _world(spark, tables_dir, {"history": "world_history"}, as_of, out)


def country_lookback(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Every location at nine look-back dates, read from the stored country report."""
    return _world(spark, tables_dir, {"lookback": "country_lookback"}, as_of, out)


def us_state_incidence(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """New cases per 1,000 of every US state, one column each."""
    feeds = ("county_reports", "county_population")
    return _publish(spark, tables_dir, feeds, jobs.us_reports, {"state": "us_state_incidence"}, as_of, out)


def us_county_incidence(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """New cases per 1,000 of every US county seen before the date limit, one column each."""
    feeds = ("county_reports", "county_population")
    return _publish(spark, tables_dir, feeds, jobs.us_reports, {"county": "us_county_incidence"}, as_of, out)


def mx_municipality_incidence(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """New cases per 1,000 of every municipality, one column each."""
    feeds = ("municipal_daily", "state_codes")
    names = {"municipality": "mx_municipality_incidence"}
    return _publish(spark, tables_dir, feeds, jobs.mx_reports, names, as_of, out)


def mx_state_incidence(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """New cases per 1,000 of every Mexican state, one column each."""
    feeds = ("municipal_daily", "state_codes")
    return _publish(spark, tables_dir, feeds, jobs.mx_reports, {"state": "mx_state_incidence"}, as_of, out)


def ca_province_incidence(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """New cases per 1,000 of every province, one column each."""
    names = {"province": "ca_province_incidence"}
    return _publish(spark, tables_dir, ("province_rates",), jobs.ca_reports, names, as_of, out)
