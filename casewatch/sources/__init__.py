"""Sources (stored tables, CSV and JSON files) and sinks (published CSV
reports)."""

from casewatch.sources.census import keyed_census
from casewatch.sources.county_reports import (
    daily_file_counts,
    report_date_of,
    require_daily_files,
    us_lines,
)
from casewatch.sources.files import scan_csv, scan_daily_files, scan_json_rows
from casewatch.sources.reports import publish_csv, publish_wide_csv, read_wide_report, wide_csv_lines
from casewatch.sources.tables import FEEDS, read_table, table_path

__all__ = [
    "FEEDS",
    "daily_file_counts",
    "keyed_census",
    "publish_csv",
    "publish_wide_csv",
    "read_table",
    "read_wide_report",
    "report_date_of",
    "require_daily_files",
    "scan_csv",
    "scan_daily_files",
    "scan_json_rows",
    "table_path",
    "us_lines",
    "wide_csv_lines",
]
