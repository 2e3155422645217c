"""Explicit row positions for reports whose order is part of the output.

A global ``row_number()`` would pull every row into one task.  Here rows are
numbered inside their location (a window partition bounded by the number of
days), and each location gets an offset equal to the rows of all locations
sorted before it.  Only the one-row-per-location size table is ordered as a
whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_positions(
    df: DataFrame,
    key: str,
    order: str = "date",
    out: str = "position",
    first_value: str | None = None,
) -> DataFrame:
    """Add a 1-based ``out`` ranking rows by ``key`` then ``order``.

    Strings compare by code point (case-sensitive).  With ``first_value``,
    rows whose key equals it come before all others.  ``(key, order)`` must
    be unique for the positions to be free of ties.
    """
    pin: Column
    if first_value is None:
        pin = F.lit(0)
    else:
        pin = F.when(F.col(key) == F.lit(first_value), 0).otherwise(1)
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_pin", pin)
    before = Window.orderBy("_pin", key).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(key).alias("_key"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = df.withColumn("_rn", F.row_number().over(Window.partitionBy(key).orderBy(order)))
    joined = numbered.join(offsets, numbered[key].eqNullSafe(offsets["_key"]), "inner")
    position = (F.col("_offset") + F.col("_rn")).cast("long")
    return joined.withColumn(out, position).drop("_key", "_offset", "_rn")
