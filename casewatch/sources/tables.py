"""Reading the feeds as stored tables (Parquet, one folder per feed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The feeds a full daily run reads.
FEEDS = (
    "country_rates",
    "county_reports",
    "county_population",
    "municipal_daily",
    "state_codes",
    "province_rates",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A feed stored as ``<tables_dir>/<name>.parquet``.  Reading is lazy;
    only the columns and rows a report uses are scanned."""
    return spark.read.parquet(table_path(tables_dir, name))
