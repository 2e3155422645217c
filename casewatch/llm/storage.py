"""Intermediate tables in shared storage and bounded membership filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.config import fresh_dir

FILTER_BITS = 1 << 25


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder in the shared folder and reads it back.

    The result no longer depends on shuffle files of executors, so a lost
    executor doesn't undo the work behind it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_keys(df: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parts ``df`` into rows whose ``column`` may be among the keys and rows where it surely isn't.

    ``keys`` has one column.  Its hashes set bits in a map of four megabytes,
    whatever the count of keys, which is all that is broadcast.  Rows that are
    among the keys are always in the first part; others are there where their
    bit happens to be set.
    """
    bit = lambda name: F.pmod(F.xxhash64(F.col(name)), F.lit(FILTER_BITS))
    maps = (
        keys.select(bit(keys.columns[0]).alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("_map"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits"))
    )
    place = F.bitmap_bit_position(bit(column))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_place div 8 + 1 as int), 1)")), 16, 10).cast("int")
    is_set = F.getbit(byte, F.pmod(F.col("_place"), F.lit(8)).cast("int")) == 1
    placed = df.withColumns({"_map": F.bitmap_bucket_number(bit(column)), "_place": place})
    likely = placed.join(F.broadcast(maps), "_map").where(is_set)
    others = placed.join(F.broadcast(maps), "_map", "left").where(F.col("_bits").isNull() | ~is_set)
    return likely.select(*df.columns), others.select(*df.columns)


def likely_members(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Drops most rows of ``df`` whose ``column`` isn't among the keys, before a join on it."""
    return split_by_keys(df, column, keys)[0]
