"""Validation that fails a job on input it cannot publish.

Two kinds exist.  In-plan checks raise from inside the query while the rows
are aggregated anyway, so they cost no extra pass.  Pre-flight checks run a
small job before the main plan (such as "is every daily file present") and
bring at most a handful of offending rows to the driver for the message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FeedError(ValueError):
    """Input that breaks a report's rules (missing file, unknown code, ...)."""


def _key_text(keys: Sequence[str]):
    return F.concat_ws(" / ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def unique_cells(df: DataFrame, keys: Sequence[str], value: str, what: str) -> DataFrame:
    """One row per key; the job fails if any key holds two rows."""
    keys = list(keys)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.first(value).alias(value))
    message = F.concat(F.lit(f"{what}: repeated cell "), _key_text(keys))
    checked = F.when(F.col("_rows") > 1, F.raise_error(message)).otherwise(F.col(value))
    return out.select(*keys, checked.cast(df.schema[value].dataType).alias(value))


def consistent_cells(df: DataFrame, keys: Sequence[str], value: str, what: str) -> DataFrame:
    """One row per key.  Exactly repeated cells count once; two different
    values for one key (a NULL against a value counting as different) fail
    the job.  The aggregate is partial, so copies collapse before the shuffle.
    """
    keys = list(keys)
    v = F.col(value)
    out = df.groupBy(*keys).agg(
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
        F.max(v.isNull().cast("int")).alias("_has_null"),
        F.count(v).alias("_present"),
    )
    conflict = (F.col("_lo") != F.col("_hi")) | ((F.col("_has_null") == 1) & (F.col("_present") > 0))
    message = F.concat(F.lit(f"{what}: conflicting values for "), _key_text(keys))
    # The check stands in a key, which every use of the cells reads.
    checked = F.when(conflict, F.raise_error(message)).otherwise(F.col(keys[-1])).cast(df.schema[keys[-1]].dataType)
    return out.select(*keys[:-1], checked.alias(keys[-1]), F.col("_lo").cast(df.schema[value].dataType).alias(value))


def require_no_rows(df: DataFrame, message: str, sample: int = 5) -> None:
    """Fail with ``message`` and a few examples if ``df`` has any row."""
    rows = df.limit(sample).collect()
    if rows:
        shown = "; ".join(", ".join(f"{k}={v}" for k, v in r.asDict().items()) for r in rows)
        raise FeedError(f"{message}: {shown}")


def require_rows(df: DataFrame, message: str) -> None:
    """Fail with ``message`` if ``df`` is empty."""
    if not df.limit(1).collect():
        raise FeedError(message)
