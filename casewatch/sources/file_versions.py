"""Daily report files that the publisher issues again, kept by version.

A stored table of versions has two parts: ``lines``, to which every delivery
appends a folder of its own, and ``deliveries``, which lists the file versions
in each.  A delivery counts once it is listed, so a file is replaced whole or
not at all, deliveries may come in any order and again, and a stopped one
leaves nothing behind that readers see.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.sources.county_reports import US, report_date_of

VERSION_COLUMNS = ("source_file", "published")


def add_versions(lines: DataFrame, table_dir: str) -> None:
    """Adds the file versions in ``lines``, each complete.

    Lines that share ``source_file`` and ``published`` are one version; the
    first one of a file may have no ``published``.  Only US lines are kept, but
    a version without any still replaces the one before it.
    """
    delivery = uuid.uuid4().hex
    lines.where(F.col("country_region") == US).write.parquet(f"{table_dir}/lines/delivery={delivery}")
    versions = lines.select(*VERSION_COLUMNS).distinct().withColumn("delivery", F.lit(delivery))
    versions.coalesce(1).write.mode("append").parquet(f"{table_dir}/deliveries")


def versions_for_runs(spark: SparkSession, table_dir: str, runs: Sequence[dt.datetime]) -> DataFrame:
    """The version of each file that counts for each run: the last one published by then, else the first one.

    Returns ``(as_of_date, source_file, published, delivery)``, at most one row per run and file.
    """
    times = F.array(*(F.struct(F.lit(at.date()).alias("as_of_date"), F.lit(at).cast("timestamp_ntz").alias("as_of")) for at in runs))
    versions = spark.read.parquet(f"{table_dir}/deliveries").select("*", F.inline(times))
    # A version that was delivered twice counts once.
    latest = F.max(F.struct(F.col("published").isNotNull(), "published", "delivery")).alias("latest")
    chosen = versions.where("published IS NULL OR published <= as_of").groupBy("as_of_date", "source_file").agg(latest)
    return chosen.select("as_of_date", "source_file", "latest.published", "latest.delivery")


def version_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The US lines of all versions, with ``published`` and ``delivery``."""
    return spark.read.parquet(f"{table_dir}/lines")


def of_versions(lines: DataFrame, versions: DataFrame, seen_by: str = "as_of_date") -> DataFrame:
    """The lines that belong to one of ``versions``, once for each row of it, with its column ``seen_by``."""
    chosen = versions.select(seen_by, *(F.col(c).alias(f"_{c}") for c in (*VERSION_COLUMNS, "delivery")))
    same = (F.col("source_file") == F.col("_source_file")) & (F.col("delivery") == F.col("_delivery"))
    joined = lines.join(chosen, same & F.col("published").eqNullSafe(F.col("_published")))
    return joined.drop("_source_file", "_published", "_delivery", "delivery")


def lines_as_of(spark: SparkSession, table_dir: str, as_of: dt.datetime) -> DataFrame:
    """The US lines of every file as it stood at ``as_of``, stamped with ``report_date``."""
    lines = of_versions(version_lines(spark, table_dir), versions_for_runs(spark, table_dir, [as_of]))
    return lines.drop("as_of_date").withColumn("report_date", report_date_of("source_file"))
