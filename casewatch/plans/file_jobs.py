"""The report jobs run on feeds as they are delivered: CSV and JSON files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch.config import DEFAULT_AS_OF, fresh_dir
from casewatch.functions.dates import REPORT_FILE_FORMAT, report_file_dates, snapshot_key
from casewatch.functions.expressions import number
from casewatch.operators.checks import FeedError
from casewatch.plans import jobs
from casewatch.sources.county_reports import US, days_between
from casewatch.sources.files import dated_files, file_headers, scan_csv, scan_daily_files, scan_json_rows, scan_wide_csv, text_records

#: Headings of a daily report file that the reports need, and their working names.
REPORT_HEADINGS = {
    "FIPS": ("fips", T.DoubleType()),
    "Admin2": ("admin2", T.StringType()),
    "Province_State": ("province_state", T.StringType()),
    "Country_Region": ("country_region", T.StringType()),
    "Combined_Key": ("combined_key", T.StringType()),
    "Lat": ("lat", T.DoubleType()),
    "Long_": ("long_", T.DoubleType()),
    "Confirmed": ("confirmed", T.LongType()),
}
PROVINCE_COLUMNS = T.StructType(
    [T.StructField("prname", T.StringType()), T.StructField("date", T.StringType()), T.StructField("ratetotal_last14", T.DoubleType())]
)


def us_files_incidence(
    spark: SparkSession, reports_dir: str, census_path: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """The US state and county reports from one CSV file per day and the census as JSON.

    ``reports_dir`` holds files named ``MM-dd-yyyy.csv``, or a folder of that
    name with the file's parts.  Only the files of the run are read, once; their
    US lines are kept as a table for both reports.  A missing file and text
    that is no number fail the job before any report is written.
    """
    files = dated_files(spark, reports_dir)
    wanted = [day.strftime(REPORT_FILE_FORMAT).removesuffix(".csv") for day in days_between(*report_file_dates(as_of))]
    if missing := [day for day in wanted if day not in files]:
        raise FeedError(f"{len(missing)} daily report files missing, first: {', '.join(missing[:10])}")
    columns = {heading: kind for heading, (_, kind) in REPORT_HEADINGS.items()}
    lines = scan_daily_files(spark, [path for day in wanted for path in files[day]], columns, header_marker="Combined_Key")
    names = {heading: name for heading, (name, _) in REPORT_HEADINGS.items()}
    lines = lines.withColumnsRenamed(names | {"date": "report_date"}).where(F.col("country_region") == US)
    reports = jobs.store(lines, fresh_dir(spark, "us-lines"))
    return jobs.us_incidence(spark, reports, scan_json_rows(spark, census_path), as_of, out)


def municipal_snapshot(spark: SparkSession, path: str, snapshot: str) -> DataFrame:
    """One snapshot file, its days headed ``dd-MM-yyyy``, in the form of the stored feed."""
    headers = file_headers(spark, path)
    parts = []
    for file, names in headers.items():
        cells = [F.lit(snapshot).alias("snapshot")]
        for i, name in enumerate(names):
            if name == "nombre":
                cells.append(F.col(f"_c{i}").alias(name))
            elif name in ("cve_ent", "poblacion"):
                cells.append(number(f"_c{i}", "bigint", name).alias(name))
            else:
                day = dt.datetime.strptime(name, "%d-%m-%Y")
                cells.append(number(f"_c{i}", "bigint", "daily cases").alias(f"d{day:%Y%m%d}"))
        parts.append(text_records(spark, [file], len(names)).select(*cells))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def feed_files_incidence(
    spark: SparkSession,
    rates_path: str,
    snapshots_dir: str,
    provinces_path: str,
    catalogue: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    out: str | None = None,
) -> DataFrame:
    """The national, municipal, Mexican state and provincial reports from their feed files.

    ``rates_path`` has one line per date and one column per location.
    ``snapshots_dir`` holds ``yyyyMMdd.csv`` with one column per day; the run
    reads the one it uses.  Text that is no number fails the job.  Each report
    is published as a wide CSV.
    """
    out = out or jobs.default_output(spark)
    run = f"{jobs.new_version(out, as_of)}/files"
    runner = jobs.ReportRunner()
    rates = scan_wide_csv(spark, rates_path, "date", "location", "rate", "two-week rate")
    jobs.world_reports(spark, rates, run, as_of, runner, {"country": "country"})
    key = snapshot_key(as_of)
    snapshot = jobs.store(municipal_snapshot(spark, f"{snapshots_dir}/{key}.csv", key), fresh_dir(spark, "snapshot"))
    jobs.mx_reports(spark, snapshot, catalogue, run, as_of, runner, {"municipality": "mx_municipality", "state": "mx_state"})
    jobs.ca_reports(spark, scan_csv(spark, provinces_path, PROVINCE_COLUMNS), run, as_of, runner, {"province": "ca_province"})
    jobs.raise_failures(runner)
    jobs.write_status(spark, run, runner.status)
    jobs.record_version(spark, out, as_of, "files", run)
    return jobs.tagged_rows(spark, runner)
