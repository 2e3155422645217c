"""Tables that outlive a run: daily files with their corrections, and an archive of incidence."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.config import DEFAULT_AS_OF, fresh_dir
from casewatch.operators.lookback import anchor_dates, collect_anchors, lookback_table
from casewatch.operators.panel import dealt, latest_record
from casewatch.plans import common, jobs, mexico, us
from casewatch.sources.file_versions import add_versions, lines_as_of, version_lines, versions_for_runs
from casewatch.sources.tables import read_table

RUN_TIME = dt.time(12, 0)
MERGED_COLUMNS = ("report_date", "published", "fips", "admin2", "province_state", "combined_key", "confirmed", "last_update")
PANEL_KEY = ("level", "location", "date")


def daily_runs(first: dt.date, last: dt.date) -> list[dt.datetime]:
    return [dt.datetime.combine(first + dt.timedelta(days=i), RUN_TIME) for i in range((last - first).days + 1)]


def _all_versions(spark: SparkSession, tables_dir: str) -> str:
    """A new table of file versions with the first and the republished ones."""
    table_dir = fresh_dir(spark, "file-versions")
    first = read_table(spark, tables_dir, "county_reports").withColumn("published", F.lit(None).cast("timestamp_ntz"))
    add_versions(first, table_dir)
    add_versions(read_table(spark, tables_dir, "republished_reports").select(first.columns), table_dir)
    return table_dir


def us_republished_files_merge(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The US lines of every daily file as it stood at ``as_of``, after the publisher issued some again."""
    merged = lines_as_of(spark, _all_versions(spark, tables_dir), as_of).select(*MERGED_COLUMNS)
    return jobs.store(merged, fresh_dir(spark, "merged-files"))


def us_state_incidence_revisions(
    spark: SparkSession, tables_dir: str, first_run: dt.date = dt.date(2022, 1, 20), last_run: dt.date = dt.date(2022, 1, 26)
) -> DataFrame:
    """State values that changed between the runs of two days in a row, as corrected files arrived."""
    table_dir, runs = _all_versions(spark, tables_dir), daily_runs(first_run, last_run)
    versions = versions_for_runs(spark, table_dir, runs)
    return us.state_incidence_revisions(version_lines(spark, table_dir), versions, read_table(spark, tables_dir, "county_population"), runs)


def merge_run(spark: SparkSession, archive_dir: str, panel: DataFrame, run_date: dt.date) -> None:
    """Adds the panel of one run to an archive that holds each place and date once.

    The value of the latest run that has a row stays, whatever the order in
    which runs are merged.  The merged archive is a new version; until it is
    complete and recorded, readers have the one before.
    """
    rows = panel.select(*PANEL_KEY, "incidence", F.lit(run_date).alias("run_date"))
    before = read_archive(spark, archive_dir)
    if before is not None:
        both = dealt(rows.unionByName(before), PANEL_KEY[:2], panel.count() + before.count())
        rows = latest_record(both, PANEL_KEY, ["incidence"], order="run_date").select(*rows.columns)
    folder = jobs.new_version(archive_dir, dt.datetime.combine(run_date, RUN_TIME))
    rows.write.parquet(folder)
    jobs.record_version(spark, archive_dir, dt.datetime.min, "archive", folder)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame | None:
    """The archive as the last merged run left it, or None before the first."""
    folder = jobs.latest_version(spark, archive_dir, dt.datetime.min, "archive")
    return spark.read.parquet(folder) if folder else None


def incidence_archive_merge(
    spark: SparkSession,
    tables_dir: str,
    first_run: dt.date = dt.date(2022, 1, 25),
    last_run: dt.date = dt.date(2022, 1, 26),
    archive_dir: str | None = None,
) -> DataFrame:
    """An archive of every feed's incidence over the runs of a range of days."""
    archive_dir = archive_dir or fresh_dir(spark, "archive")
    for as_of in daily_runs(first_run, last_run):
        merge_run(spark, archive_dir, jobs.common_incidence_panel(spark, tables_dir, as_of), as_of.date())
    return read_archive(spark, archive_dir)


def common_panel_latest(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every place's latest row across all feeds, also where its value is missing."""
    t = lambda name: read_table(spark, tables_dir, name)
    feeds = [t(x) for x in ("country_rates", "county_reports", "county_population", "municipal_daily", "state_codes", "province_rates")]
    return latest_record(common.incidence_panel(*feeds, as_of), ["level", "location"], ["incidence"])


def us_county_top_incidence(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ten counties of each US state with the highest latest incidence."""
    return us.county_top_incidence(
        read_table(spark, tables_dir, "county_reports"), read_table(spark, tables_dir, "county_population"), as_of
    )


def mx_municipality_lookback(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each municipality's incidence at the nine look-back dates of its own report."""
    report = mexico.municipality_incidence(
        read_table(spark, tables_dir, "municipal_daily"), read_table(spark, tables_dir, "state_codes"), as_of
    )
    report = jobs.store(report, fresh_dir(spark, "municipal-report"))
    return lookback_table(report, collect_anchors(anchor_dates(report)))
