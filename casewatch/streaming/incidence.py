"""US state and county incidence kept current as daily files arrive.

Each micro-batch:

1. stores its lines, collapsed per key, date and code, as ``lines/batch=<id>``
   (rewritten whole if the batch is replayed after a restart, so a replay never
   doubles lines);
2. finds the locations the batch touches: the combined keys it holds (whose
   code repair may change) and, for states, every state holding lines of
   those keys;
3. recomputes the whole series of those locations from the collapsed lines
   with the batch report logic, so a late file also updates the 13 rows
   after its date;
4. replaces only the hash buckets of those locations in the report table
   (dynamic partition overwrite).

The final table equals the batch report for the run time once every file
of D-384 to D-2 has arrived; files outside that range are ignored.  The
checkpoint holds the stream's progress, so a restart resumes where it
stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewatch.functions.dates import first_kept_date, report_file_dates
from casewatch.operators.panel import trailing_days
from casewatch.plans import us
from casewatch.streaming.ingest import read_report_stream

# Hash buckets of the report table; a batch rewrites only its buckets.
BUCKETS = 64
LINE_COLUMNS = ("report_date", "fips", "admin2", "province_state", "combined_key", "confirmed")
LEVELS = ("state", "county")


def bucket_of(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS)).cast("int")


def _placeholders(buckets: DataFrame) -> DataFrame:
    """One empty row per rewritten bucket, so a bucket whose locations all
    vanished is still replaced."""
    return buckets.select(
        F.lit(None).cast("string").alias("location"),
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("double").alias("incidence"),
        "bucket",
    )


def _distinct_buckets(locations: DataFrame, key: str) -> DataFrame:
    """The report buckets of some locations, at most ``BUCKETS`` rows, found once."""
    found = locations.where(F.col(key).isNotNull()).select(bucket_of(key).alias("bucket")).distinct().collect()
    buckets = locations.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    return buckets.where(F.col("bucket").isin([r["bucket"] for r in found]))


def _county_update(all_lines: DataFrame, touched_keys: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    buckets = _distinct_buckets(touched_keys, "combined_key")
    lines = all_lines.withColumn("bucket", bucket_of("combined_key")).join(F.broadcast(buckets), "bucket", "left_semi")
    panel = us.county_daily_panel(us.by_county(us.joined_lines(us.coded_lines(lines), census), all_lines))
    detail = us.incidence_detail(panel.withColumnRenamed("confirmed", "cases"), "combined_key")
    first = first_kept_date(as_of, us.RETENTION_DAYS, inclusive=False)
    report = trailing_days(detail, first).select(
        F.col("combined_key").alias("location"), "date", "incidence", bucket_of("combined_key").alias("bucket")
    )
    return report.unionByName(_placeholders(buckets))


def _state_update(all_lines: DataFrame, touched_keys: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    places = all_lines.select("combined_key", "province_state").distinct()
    buckets = _distinct_buckets(places.join(touched_keys, "combined_key", "left_semi"), "province_state")
    # A key's code may come from a line that names another state.
    lines = us.coded_lines(all_lines).withColumn("bucket", bucket_of("province_state"))
    lines = lines.join(F.broadcast(buckets), "bucket", "left_semi")
    totals = us.state_daily_totals(us.joined_lines(lines, census))
    detail = us.incidence_detail(totals.withColumnRenamed("confirmed", "cases"), "state")
    first = first_kept_date(as_of, us.RETENTION_DAYS, inclusive=False)
    report = trailing_days(detail, first).select(
        F.col("state").alias("location"), "date", "incidence", bucket_of("state").alias("bucket")
    )
    return report.unionByName(_placeholders(buckets))


def update_report(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    state_dir: str,
    census: DataFrame,
    as_of: dt.datetime,
    level: str,
) -> None:
    """Apply one micro-batch of report lines (see the module notes)."""
    first, last = report_file_dates(as_of)
    kept = batch.where(F.col("report_date").between(F.lit(first), F.lit(last))).select(*LINE_COLUMNS)
    batch_path = f"{state_dir}/lines/batch={batch_id}"
    us.collapsed_lines(kept).write.mode("overwrite").parquet(batch_path)
    new_lines = spark.read.parquet(batch_path)
    touched_keys = new_lines.select("combined_key").distinct()
    if not touched_keys.limit(1).collect():
        return
    all_lines = spark.read.parquet(f"{state_dir}/lines").drop("batch")
    if level == "county":
        rows = _county_update(all_lines, touched_keys, census, as_of)
    else:
        rows = _state_update(all_lines, touched_keys, census, as_of)
    # A bucket's rows come from all tasks, each of which would write a file of its own.
    (
        rows.hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(f"{state_dir}/report")
    )


def start_incidence_stream(
    spark: SparkSession,
    landing_dir: str,
    census: DataFrame,
    state_dir: str,
    as_of: dt.datetime,
    level: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start (or resume) the stream over the files in ``landing_dir``;
    processes what is there and stops."""
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}")
    lines = read_report_stream(spark, landing_dir, files_per_batch).select(*LINE_COLUMNS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        update_report(spark, batch, batch_id, state_dir, census, as_of, level)

    return (
        lines.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current report: ``location, date, incidence``."""
    rows = spark.read.parquet(f"{state_dir}/report")
    return rows.where(F.col("location").isNotNull()).select("location", "date", "incidence")
