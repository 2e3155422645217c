"""Wide-to-long and long-to-wide reshaping.

Feeds arrive wide (one column per day or per place) and are unpivoted
straight after the scan; reports stay long until they are published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.expressions import quoted_name, sql_literal


def unpivot_panel(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    name: str,
    value: str,
    keys: Sequence | None = None,
) -> DataFrame:
    """Wide to long, keeping blank cells as NULL rows: one row per input row
    and value column, ``name`` holding the column's key (``keys[i]``, by
    default the column name).  A narrow ``stack`` generator: no shuffle,
    each input row expands in place."""
    keys = list(values) if keys is None else list(keys)
    if len(keys) != len(values):
        raise ValueError("one key per value column")
    if not values:
        raise ValueError("no value columns to unpivot")
    pairs = ", ".join(f"{sql_literal(k)}, {quoted_name(v)}" for k, v in zip(keys, values))
    stack = f"stack({len(values)}, {pairs}) AS ({quoted_name(name)}, {quoted_name(value)})"
    return df.selectExpr(*[quoted_name(i) for i in ids], stack)


def distinct_labels(df: DataFrame, column: str) -> list:
    """Sorted distinct values of ``column``, which become DataFrame columns.
    NULL labels are rejected.  A DataFrame's columns are always known to the
    driver; wide CSV files are written without this list."""
    labels = [r[0] for r in df.select(column).distinct().collect()]
    if any(label is None for label in labels):
        raise ValueError(f"a NULL {column} cannot head a report column")
    return sorted(labels)


def pivot_panel(
    df: DataFrame,
    row: str = "date",
    column: str = "location",
    value: str = "incidence",
    labels: Sequence | None = None,
) -> DataFrame:
    """Long to wide: one row per ``row`` value, one column per label.

    Absent cells are NULL.  Give ``labels`` (the report's locations before
    any date trim) so that the columns are fixed and no extra job discovers
    them.  Labels that differ only in case cannot both be DataFrame columns
    under Spark's default case-insensitive resolution; publish such reports
    with ``publish_wide_csv``, which writes text lines.
    """
    if labels is None:
        labels = distinct_labels(df, column)
    return df.groupBy(row).pivot(column, list(labels)).agg(F.first(value)).orderBy(row)


def transpose_panel(
    df: DataFrame, row: str = "date", column: str = "location", value: str = "incidence"
) -> DataFrame:
    """Date rows by location columns turned into location rows by date
    columns (headed ``yyyy-MM-dd``)."""
    keyed = df.withColumn("_day", F.date_format(row, "yyyy-MM-dd"))
    days = distinct_labels(keyed, "_day")
    return keyed.groupBy(column).pivot("_day", days).agg(F.first(value)).orderBy(column)
