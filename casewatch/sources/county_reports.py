"""Daily county report files: one file per report date, cumulative counts.

The feed may be a table with one row per file line and the file name in
``source_file`` (``MM-dd-yyyy.csv``), or an ingested table partitioned by
``report_date``.  A run reads the files of D-384 to D-2; the file-name list
is a run constant, so the filter reaches the scan (partition pruning on an
ingested table, a pushed ``IN`` on the raw one).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions.dates import file_name_for
from casewatch.functions.expressions import is_in
from casewatch.operators.checks import FeedError

# Columns of a report line that the incidence reports read.
LINE_COLUMNS = ("fips", "admin2", "province_state", "combined_key", "lat", "long_", "confirmed")
# A report file name: the report date, month first.
FILE_NAME_PATTERN = r"^([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv$"
FILE_DATE_FORMAT = "MM-dd-yyyy"
US = "US"


def report_date_of(file_name: str | Column) -> Column:
    """Date named by a report file, NULL when the name is not a date."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    text = F.regexp_extract(c, FILE_NAME_PATTERN, 1)
    return F.when(text != "", F.try_to_date(text, FILE_DATE_FORMAT))


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _stamped(reports: DataFrame) -> DataFrame:
    if "report_date" in reports.columns:
        return reports
    return reports.withColumn("report_date", report_date_of("source_file"))


def file_key(reports: DataFrame) -> str:
    """The column naming a line's file: ``report_date`` on an ingested
    table, else ``source_file``.  Grouping by it before parsing dates keeps
    the parse off the per-line path."""
    return "report_date" if "report_date" in reports.columns else "source_file"


def with_report_date(df: DataFrame) -> DataFrame:
    """Stamp ``report_date`` from ``source_file`` (once the rows are few)."""
    if "report_date" in df.columns:
        return df
    return df.withColumn("report_date", report_date_of("source_file")).drop("source_file")


def _in_range(reports: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    if "report_date" in reports.columns:
        return reports.where(F.col("report_date").between(F.lit(first), F.lit(last)))
    names = [file_name_for(d) for d in days_between(first, last)]
    return reports.where(is_in("source_file", names))


def lines_between(reports: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """All lines (every country) of the files dated ``first`` to ``last``."""
    return _stamped(_in_range(reports, first, last))


def us_lines(
    reports: DataFrame, first: dt.date | None = None, last: dt.date | None = None, stamp: bool = True
) -> DataFrame:
    """US lines of a file-date range, or of every file (``first`` and
    ``last`` omitted).  With ``stamp`` each line gets ``report_date``;
    otherwise it keeps its file key, for callers that aggregate first."""
    lines = reports if first is None else _in_range(reports, first, last)
    lines = lines.where(F.col("country_region") == F.lit(US))
    key = file_key(reports)
    lines = lines.select(key, *LINE_COLUMNS)
    if not stamp:
        return lines
    lines = with_report_date(lines)
    return lines.where(F.col("report_date").isNotNull()).select("report_date", *LINE_COLUMNS)


def daily_file_counts(reports: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar date of the range: lines in that date's file,
    US lines among them, and whether the file is present at all."""
    spark = reports.sparkSession
    key = file_key(reports)
    per_file = (
        _in_range(reports, first, last)
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("country_region") == F.lit(US), 1)).alias("us_rows"),
        )
    )
    counts = with_report_date(per_file)
    n_days = (last - first).days + 1
    calendar = spark.range(n_days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("report_date")
    )
    out = calendar.join(counts, "report_date", "left")
    return out.select(
        "report_date",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("us_rows", F.lit(0)).cast("long").alias("us_rows"),
        (F.coalesce("rows", F.lit(0)) > 0).alias("present"),
    )


def require_daily_files(reports: DataFrame, first: dt.date, last: dt.date) -> None:
    """Fail before any report is computed if a file of the range has no
    line.  One aggregate over the file key; the present keys (at most one
    per day of the range) are compared on the driver."""
    key = file_key(reports)
    present = {r[0] for r in _in_range(reports, first, last).select(key).distinct().collect()}
    wanted = days_between(first, last)
    if key == "source_file":
        missing = [d for d in wanted if file_name_for(d) not in present]
    else:
        missing = [d for d in wanted if d not in present]
    if missing:
        days = ", ".join(str(d) for d in missing[:10])
        raise FeedError(f"{len(missing)} daily report files missing, first: {days}")
