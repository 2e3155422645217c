"""Daily county report files as a stream.

Files land in a folder, in any order, either flat (``12-01-2020.csv``) or
one folder per file (``.../source_file=12-01-2020.csv/part-....csv``); the
report date is read from that name.  Files whose name is not a date are
rejected (their lines are not ingested).

Ingest uses the file source with a checkpoint and the Parquet file sink:
the checkpoint records which files each micro-batch took, and the sink
commits a batch's files atomically in its log, so a stop and restart at
any point neither loses a file nor reads one twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from casewatch.sources.files import QUOTED_EMPTY, typed_cell

# Columns of a daily report file as delivered (source_file is the name).
REPORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("fips", T.DoubleType()),
        T.StructField("admin2", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("country_region", T.StringType()),
        T.StructField("last_update", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long_", T.DoubleType()),
        T.StructField("confirmed", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("recovered", T.LongType()),
        T.StructField("active", T.LongType()),
        T.StructField("combined_key", T.StringType()),
        T.StructField("incident_rate", T.DoubleType()),
        T.StructField("case_fatality_ratio", T.DoubleType()),
    ]
)

INGESTED_COLUMNS = ("report_date", "fips", "admin2", "province_state", "combined_key", "confirmed", "last_update")

# The date in a report file's name, or in the name of the folder that holds
# a file's parts.
FILE_DATE = r"(?:^|/)(?:[^/=]+=)?([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv(?:/[^/]*)?$"


def file_report_date(path: Column) -> Column:
    # The pattern needs the last two names only; long paths take long to search on every line.
    text = F.regexp_extract(F.substring_index(path, "/", -2), FILE_DATE, 1)
    return F.when(text != "", F.try_to_date(text, "MM-dd-yyyy"))


def read_report_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """US lines of the files arriving in ``landing_dir``, stamped with
    ``report_date``; lines of files not named by a date are dropped.

    Names keep their exact text.  A number column with other text than a
    number, a blank, ``NA`` or ``NaN`` fails the batch.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in REPORT_FILE_SCHEMA.fields])
    raw = (
        spark.readStream.schema(text)
        .option("emptyValue", QUOTED_EMPTY)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .csv(landing_dir)
    )
    cells = {f.name: typed_cell(F.col(f.name), f.dataType, f.name) for f in REPORT_FILE_SCHEMA.fields}
    stamped = raw.select(file_report_date(F.col("_metadata.file_path")).alias("report_date"), *(c.alias(n) for n, c in cells.items()))
    return stamped.where(F.col("report_date").isNotNull() & (F.col("country_region") == F.lit("US")))


def ingest_daily_files(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start (or resume) appending the landing files to a Parquet table
    partitioned by ``report_date``; processes what is there and stops."""
    lines = read_report_stream(spark, landing_dir, files_per_batch).select(*INGESTED_COLUMNS)
    return (
        lines.writeStream.format("parquet")
        .partitionBy("report_date")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(table_dir)
    )


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of an ingested table (read through the sink's
    log, so half-written batches are never seen)."""
    return spark.read.parquet(table_dir).select(*INGESTED_COLUMNS)
