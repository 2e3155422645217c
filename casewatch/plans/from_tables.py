"""Every report and diagnostic as a function of ``(spark, tables_dir)``.

``tables_dir`` holds the feeds as ``<name>.parquet``.  Each function reads
the feeds it needs and returns a lazy DataFrame; a keyword ``as_of`` sets the
run time.  Pre-flight checks (missing daily files or snapshot, shared
municipal labels, repeated provincial cells) run when the function is called.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casewatch.config import DEFAULT_AS_OF, fresh_dir
from casewatch.plans import canada, common, jobs, mexico, us, world
from casewatch.sources.census import keyed_census
from casewatch.sources.county_reports import daily_file_counts
from casewatch.functions.dates import report_file_dates
from casewatch.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _lookback(report: DataFrame) -> DataFrame:
    """The look-back table of a report, stored first as both its dates and its values are read."""
    return world.country_lookback(jobs.store(report, fresh_dir(report.sparkSession, "report")))


# National feed --------------------------------------------------------------


def world_rates_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return world.rates_long(_t(spark, tables_dir, "country_rates"))


def country_incidence(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return world.country_incidence(_t(spark, tables_dir, "country_rates"), as_of)


def world_latest(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return world.world_latest(country_incidence(spark, tables_dir, as_of))


def world_history(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return world.world_history(country_incidence(spark, tables_dir, as_of))


def country_lookback(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _lookback(country_incidence(spark, tables_dir, as_of))


def lookback_anchor_dates(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return world.lookback_anchor_dates(country_incidence(spark, tables_dir, as_of))


def world_pinned_order(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return world.pinned_order(country_incidence(spark, tables_dir, as_of))


def world_panel_transposed(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return world.transposed(country_incidence(spark, tables_dir, as_of))


def world_latest_all_locations(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return world.latest_all_locations(country_incidence(spark, tables_dir, as_of))


def world_feed_cell_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return world.feed_cell_issues(_t(spark, tables_dir, "country_rates"))


# Provincial feed ------------------------------------------------------------


def ca_province_incidence(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return canada.province_incidence(_t(spark, tables_dir, "province_rates"), as_of)


def ca_province_lookback(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each province's incidence at the nine look-back dates of the national
    table, chosen on the provincial report's own dates."""
    return _lookback(canada.province_incidence(_t(spark, tables_dir, "province_rates"), as_of))


def ca_province_rates_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canada.rates_long(_t(spark, tables_dir, "province_rates"))


def province_rates_repeated_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canada.repeated_cells(_t(spark, tables_dir, "province_rates"))


# Municipal feed -------------------------------------------------------------


def _mx(spark: SparkSession, tables_dir: str):
    return _t(spark, tables_dir, "municipal_daily"), _t(spark, tables_dir, "state_codes")


def mx_snapshot_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    feed, _ = _mx(spark, tables_dir)
    return mexico.snapshot_rows(feed, as_of).select("snapshot", "cve_ent", "poblacion", "nombre")


def mx_daily_long(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return mexico.daily_long(*_mx(spark, tables_dir), as_of)


def mx_cumulative_panel(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    long = mexico.daily_long(*_mx(spark, tables_dir), as_of)
    return mexico.cumulative_panel(long).select("cve_ent", "date", "confirmed")


def mx_state_daily_totals(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return mexico.state_daily_totals(*_mx(spark, tables_dir), as_of)


def mx_municipality_incidence(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return mexico.municipality_incidence(*_mx(spark, tables_dir), as_of)


def mx_municipality_incidence_all_dates(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return mexico.municipality_incidence_all_dates(*_mx(spark, tables_dir), as_of)


def mx_state_incidence(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return mexico.state_incidence(*_mx(spark, tables_dir), as_of)


def mx_state_lookback(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each Mexican state's incidence at the nine look-back dates of the
    national table, chosen on the state report's own dates."""
    return _lookback(mexico.state_incidence(*_mx(spark, tables_dir), as_of))


def mx_state_incidence_detail(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return mexico.state_incidence_detail(*_mx(spark, tables_dir), as_of)


def mx_label_conflicts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return mexico.label_conflicts_for_run(*_mx(spark, tables_dir), as_of)


def mx_unknown_state_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mexico.unknown_state_codes(*_mx(spark, tables_dir))


def mx_snapshot_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mexico.snapshot_revisions(_t(spark, tables_dir, "municipal_daily"))


# US county reports ----------------------------------------------------------


def _us(spark: SparkSession, tables_dir: str):
    return _t(spark, tables_dir, "county_reports"), _t(spark, tables_dir, "county_population")


def us_reports_window_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    reports, _ = _us(spark, tables_dir)
    return us.window_lines(reports, as_of)


def us_daily_files_check(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    reports, _ = _us(spark, tables_dir)
    first, last = report_file_dates(as_of)
    return daily_file_counts(reports, first, last)


def us_fips_repaired(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    reports, _ = _us(spark, tables_dir)
    return us.repaired_lines(us.window_lines(reports, as_of))


def census_population_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_census(_t(spark, tables_dir, "county_population"))


def us_county_daily_panel(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return us.county_panel_for_run(*_us(spark, tables_dir), as_of)


def us_state_daily_totals(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return us.state_totals_for_run(*_us(spark, tables_dir), as_of)


def us_state_incidence(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return us.state_incidence(*_us(spark, tables_dir), as_of)


def us_state_incidence_detail(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return us.state_incidence_detail(*_us(spark, tables_dir), as_of)


def us_state_incidence_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return us.state_incidence_all_dates(*_us(spark, tables_dir))


def us_state_incidence_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_run: dt.date = dt.date(2022, 1, 20),
    last_run: dt.date = dt.date(2022, 1, 26),
) -> DataFrame:
    return us.state_incidence_backfill(*_us(spark, tables_dir), first_run, last_run)


def us_state_lookback(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    report = us.state_incidence(*_us(spark, tables_dir), as_of)
    return _lookback(report)


def us_county_incidence(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return us.county_incidence(*_us(spark, tables_dir), as_of)


def us_county_incidence_detail(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return us.county_incidence_detail(*_us(spark, tables_dir), as_of)


def us_county_incidence_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return us.county_incidence_all_dates(*_us(spark, tables_dir))


def us_county_change_14_increments(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return us.county_change_15_rows(*_us(spark, tables_dir), as_of)


def us_county_daily_new_cases(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return us.county_daily_new_cases(*_us(spark, tables_dir), as_of)


def us_county_latest_incidence(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return us.county_latest_incidence(*_us(spark, tables_dir), as_of)


def us_county_panel_ordered(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from casewatch.operators.order import ordered_positions

    panel = us.county_panel_for_run(*_us(spark, tables_dir), as_of)
    out = ordered_positions(panel, "combined_key", "date")
    return out.select("position", "combined_key", "date", "confirmed", "population")


def us_county_stretched_windows(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return us.county_stretched_windows(*_us(spark, tables_dir), as_of)


def us_cumulative_decreases(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return us.cumulative_decreases(*_us(spark, tables_dir), as_of)


def us_unmatched_report_keys(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return us.unmatched_report_keys(*_us(spark, tables_dir), as_of)


def us_county_incidence_quantiles_approx(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return us.county_incidence_quantiles(*_us(spark, tables_dir), as_of)


def us_reporting_counties_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports, _ = _us(spark, tables_dir)
    return us.reporting_counties(reports)


# All feeds ------------------------------------------------------------------


def common_incidence_panel_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The cross-feed panel as a lazy DataFrame, without writing it."""
    return common.incidence_panel(
        _t(spark, tables_dir, "country_rates"),
        *_us(spark, tables_dir),
        *_mx(spark, tables_dir),
        _t(spark, tables_dir, "province_rates"),
        as_of,
    )
