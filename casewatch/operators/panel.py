"""Operators on a long panel: one row per location key and date.

Windows are always partitioned by the location key, so one location's rows
never influence another's, and a window partition holds at most one row per
day of that location: its size is bounded by the calendar, not by the data.
Aggregations run before windows, with map-side partial aggregation, so the
shuffle in front of a window carries already collapsed rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows of a panel that one task sorts and sums.
ROWS_PER_TASK = 400_000


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def dealt(df: DataFrame, keys: str | Sequence[str], rows: int) -> DataFrame:
    """Deals a table of about ``rows`` rows into tasks by location.

    Sums and windows per location then need no further shuffle, and a longer
    table has more tasks, not larger ones.  Use it where few rows share a key and
    date, as summing them before the shuffle would only fill memory.
    """
    tasks = max(rows // ROWS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *_keys(keys))


def date_window(keys: str | Sequence[str], order: str = "date"):
    return Window.partitionBy(*_keys(keys)).orderBy(order)


def running_total(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    out: str = "confirmed",
    order: str = "date",
) -> DataFrame:
    """Cumulative sum of daily counts in date order.

    A blank day stays blank, and the total afterwards resumes as if the blank
    day had been 0.
    """
    w = date_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.when(F.col(value).isNotNull(), F.sum(value).over(w)))


def rolling_change(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    rows: int = 14,
    out: str = "last14",
    order: str = "date",
) -> DataFrame:
    """Last minus first value over ``rows`` consecutive rows of a location.

    The window counts rows, not days: a missing date stretches the span and is
    never filled.  The result is NULL unless all ``rows`` values are present,
    so a location's first ``rows - 1`` rows are NULL.  Negative changes stay.
    With ``rows=14`` the change covers 13 daily increments.
    """
    w = date_window(keys, order)
    span = w.rowsBetween(-(rows - 1), Window.currentRow)
    change = F.col(value) - F.lag(value, rows - 1).over(w)
    return df.withColumn(out, F.when(F.count(value).over(span) == rows, change))


def previous_row_change(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    out: str,
    previous: str | None = None,
    order: str = "date",
) -> DataFrame:
    """Change from the location's previous row (a row, not a calendar day)."""
    w = date_window(keys, order)
    prev = F.lag(value, 1).over(w)
    if previous:
        df = df.withColumn(previous, prev)
        return df.withColumn(out, F.col(value) - F.col(previous))
    return df.withColumn(out, F.col(value) - prev)


def fill_with_group_min(df: DataFrame, key: str | Sequence[str], col: str, out: str) -> DataFrame:
    """Fill a NULL with the smallest value seen for the same key.

    Use it on collapsed rows (few per key and day); rows of one key meet in
    one task.
    """
    w = Window.partitionBy(*_keys(key))
    return df.withColumn(out, F.coalesce(F.col(col), F.min(col).over(w)))


def sum_to_parent(
    df: DataFrame,
    keys: str | Sequence[str],
    measures: Mapping[str, str | Column],
    drop_null_keys: bool = True,
) -> DataFrame:
    """Sum measures per parent key and date over the rows present.

    NULL keys are dropped, as a group-by of the feed drops them, and an
    all-NULL sum is 0 rather than NULL.
    """
    keys = _keys(keys)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    aggs = [
        F.coalesce(F.sum(m if isinstance(m, Column) else F.col(m)), F.lit(0)).alias(name)
        for name, m in measures.items()
    ]
    return df.groupBy(*keys).agg(*aggs)


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Remove rows whose ``col`` is one of ``values``; rows with a NULL
    ``col`` are kept (a bare ``!=`` would drop them)."""
    values = list(values)
    return df.where(F.col(col).isNull() | ~F.col(col).isin(values))


def trailing_days(df: DataFrame, first_date, col: str = "date") -> DataFrame:
    """Keep rows dated on or after ``first_date`` (a date constant)."""
    return df.where(F.col(col) >= F.lit(first_date))


def latest_record(
    df: DataFrame, keys: str | Sequence[str], values: Sequence[str], order: str = "date"
) -> DataFrame:
    """Each key's row with the greatest ``order`` value, even when its values
    are NULL (no earlier value is taken).  Uses a mergeable aggregate, so it
    needs no sort and no per-key row collection."""
    keys = _keys(keys)
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order))
    out = df.groupBy(*keys).agg(F.max(order).alias(order), picked.alias("_latest"))
    return out.select(*keys, order, *[F.col(f"_latest.{v}").alias(v) for v in values])


def tag(df: DataFrame, **constants) -> DataFrame:
    """Add constant columns, such as a report or level name."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})
