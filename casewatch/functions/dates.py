"""Run-date arithmetic.

A run has a time ``as_of`` (naive local timestamp).  Every bound below is a
constant of the run, computed once here and handed to Spark as a literal, so
filters on dates and file names reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# File names of the daily county reports: month, day, year.
REPORT_FILE_FORMAT = "%m-%d-%Y.csv"
# Snapshot keys of the municipal feed.
SNAPSHOT_FORMAT = "%Y%m%d"


def first_kept_date(as_of: dt.datetime, days: int, inclusive: bool) -> dt.date:
    """First calendar date kept by a trailing-days rule.

    Dates are midnights compared with the timestamp ``as_of - days``: either
    ``date >= bound`` (``inclusive``) or ``date > bound``.
    """
    bound = as_of - dt.timedelta(days=days)
    day = bound.date()
    at_midnight = bound.time() == dt.time(0, 0)
    if inclusive and at_midnight:
        return day
    return day + dt.timedelta(days=1)


def report_file_dates(
    as_of: dt.datetime, first_back: int = 384, last_back: int = 2
) -> tuple[dt.date, dt.date]:
    """First and last daily report file dates a run reads: D-384 to D-2."""
    day = as_of.date()
    return day - dt.timedelta(days=first_back), day - dt.timedelta(days=last_back)


def file_name_for(day: dt.date) -> str:
    return day.strftime(REPORT_FILE_FORMAT)


def snapshot_key(as_of: dt.datetime, cutoff_hour: int = 21) -> str:
    """The municipal snapshot a run uses: today's from ``cutoff_hour`` on,
    otherwise yesterday's, i.e. the date of ``as_of - cutoff_hour hours``."""
    return (as_of - dt.timedelta(hours=cutoff_hour)).strftime(SNAPSHOT_FORMAT)


def parse_date(text: str | Column, fmt: str, strict: bool = True) -> Column:
    """Text to date with a Spark pattern such as ``MM-dd-yyyy``.

    ``strict`` fails the job on text that does not match; otherwise it gives
    NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.to_date(c, fmt) if strict else F.try_to_date(c, fmt)


def format_date(date: str | Column, fmt: str) -> Column:
    c = F.col(date) if isinstance(date, str) else date
    return F.date_format(c, fmt)


def shift_date(date: str | Column, days: int = 0, months: int = 0) -> Column:
    """Step back ``days`` days and ``months`` calendar months (clamped to the
    end of a shorter month)."""
    c = F.col(date) if isinstance(date, str) else date
    if months:
        c = F.add_months(c, -months)
    if days:
        c = F.date_sub(c, days)
    return c
