"""Jobs that compute and publish reports.

Output layout below an output folder ``out`` (by default
``<spark.checkpoint.dir>/casewatch/reports``), one run folder per run time:

    <out>/<yyyyMMddTHHmmss>/<version>/<report>/rows/   report rows (Parquet)
    <out>/<yyyyMMddTHHmmss>/<version>/<report>/csv/    published CSV, in order
    <out>/<yyyyMMddTHHmmss>/<version>/_status/         one row per report: ok or why not
    <out>/_versions/                                   finished runs, append only

Every run writes a version folder of its own and, when all is written,
records it in the ``_versions`` table; ``latest_version`` gives the last one
recorded.  A run that stops midway is never recorded, so readers keep the
version before it, and what an earlier run returned stays readable.  Intermediate results shared by two reports are
written once below ``_work`` and read back, which also cuts their lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch.config import DEFAULT_AS_OF, as_of_key, fresh_dir, shared_dir
from casewatch.operators.checks import require_no_rows
from casewatch.operators.lookback import anchor_dates, collect_anchors, lookback_table
from casewatch.operators.panel import rolling_change, sum_to_parent, trailing_days
from casewatch.functions.dates import first_kept_date
from casewatch.functions.expressions import per_capita_rate
from casewatch.plans import canada, common, mexico, us, world
from casewatch.sources.reports import csv_field, publish_csv, publish_wide_csv, read_wide_report
from casewatch.sources.tables import read_table

RESULT_COLUMNS = ("report", "location", "slot", "date", "incidence")


def default_output(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/casewatch/reports"


def run_folder(out: str, as_of: dt.datetime) -> str:
    return f"{out.rstrip('/')}/{as_of_key(as_of)}"


def new_version(out: str, as_of: dt.datetime) -> str:
    """A folder that no other run writes to."""
    return f"{run_folder(out, as_of)}/{uuid.uuid4().hex[:12]}"


def _versions(spark: SparkSession, out: str, as_of: dt.datetime, job: str) -> list:
    try:
        found = spark.read.parquet(f"{out.rstrip('/')}/_versions")
    except AnalysisException:
        return []
    own = found.where((F.col("run") == as_of_key(as_of)) & (F.col("job") == job))
    return own.orderBy(F.desc("number")).limit(1).collect()


def record_version(spark: SparkSession, out: str, as_of: dt.datetime, job: str, folder: str) -> None:
    """Makes ``folder`` the latest version of a job's run."""
    last = _versions(spark, out, as_of, job)
    row = (job, as_of_key(as_of), last[0]["number"] + 1 if last else 1, folder)
    table = spark.createDataFrame([row], "job string, run string, number long, folder string")
    table.coalesce(1).write.mode("append").parquet(f"{out.rstrip('/')}/_versions")


def latest_version(spark: SparkSession, out: str, as_of: dt.datetime, job: str) -> str | None:
    """The folder of the last finished run of ``job`` (``world``, ``us``, ``mx``,
    ``all``, ``common_panel``, ``published`` or a single report's name), or None."""
    last = _versions(spark, out, as_of, job)
    return last[0]["folder"] if last else None


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing ``path``) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _as_result(df: DataFrame, report: str) -> DataFrame:
    cols = {c: F.col(c) for c in df.columns}
    return df.select(
        F.lit(report).alias("report"),
        cols.get("location", F.lit(world.WORLD)).alias("location"),
        cols.get("slot", F.lit(None)).cast("int").alias("slot"),
        cols.get("date", cols.get("anchor_date")).cast("date").alias("date"),
        F.col("incidence").cast("double").alias("incidence"),
    )


def _union(parts: list[DataFrame], spark: SparkSession) -> DataFrame:
    if not parts:
        schema = T.StructType(
            [
                T.StructField("report", T.StringType()),
                T.StructField("location", T.StringType()),
                T.StructField("slot", T.IntegerType()),
                T.StructField("date", T.DateType()),
                T.StructField("incidence", T.DoubleType()),
            ]
        )
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Publishing helpers ---------------------------------------------------------


def publish_report(report: DataFrame, folder: str, labels: DataFrame | None = None) -> DataFrame:
    """Store a long report's rows and publish its wide CSV; the stored rows
    are returned."""
    rows = store(report, f"{folder}/rows")
    publish_wide_csv(rows, f"{folder}/csv", labels=labels)
    return rows


def publish_world_series(rows: DataFrame, folder: str) -> None:
    """A ``date, World`` CSV in date order."""
    publish_csv(rows.select("date", F.col("incidence").alias(world.WORLD)), f"{folder}/csv", ["date"])


def publish_lookback(rows: DataFrame, folder: str) -> None:
    """One row per location: its name (headed ``date``) and the values at
    the nine anchor dates, which head the columns."""
    anchors = rows.select("slot", "anchor_date").distinct().orderBy("slot").collect()
    header = ",".join(["date"] + [str(r["anchor_date"]) for r in anchors])
    cells = rows.groupBy("location").agg(
        F.sort_array(F.collect_list(F.struct("slot", csv_field(F.col("incidence")).alias("v")))).alias("_c")
    )
    lines = cells.select(
        F.lit(1).alias("_part"),
        F.col("location").alias("_order"),
        F.concat_ws(",", F.concat(F.array(csv_field(F.col("location"))), F.transform("_c", lambda c: c["v"]))).alias(
            "value"
        ),
    )
    head = rows.sparkSession.range(1).select(
        F.lit(0).alias("_part"), F.lit(None).cast("string").alias("_order"), F.lit(header).alias("value")
    )
    (
        head.unionByName(lines)
        .repartition(1)
        .sortWithinPartitions("_part", "_order")
        .select("value")
        .write.mode("overwrite")
        .text(f"{folder}/csv")
    )


def write_status(spark: SparkSession, run: str, status: list[tuple[str, str, str | None]]) -> None:
    schema = "report string, status string, error string"
    spark.createDataFrame(status, schema).coalesce(1).write.mode("overwrite").parquet(f"{run}/_status")


class ReportRunner:
    """Runs named report steps, recording failures instead of stopping."""

    def __init__(self) -> None:
        self.status: list[tuple[str, str, str | None]] = []
        self.results: list[DataFrame] = []
        self.failed: set[str] = set()

    def run(self, name: str, step: Callable[[], DataFrame], needs: tuple[str, ...] = ()) -> DataFrame | None:
        missing = [n for n in needs if n in self.failed]
        if missing:
            self.failed.add(name)
            self.status.append((name, "failed", f"needs {', '.join(missing)}"))
            return None
        try:
            rows = step()
        except Exception as exc:
            self.failed.add(name)
            self.status.append((name, "failed", f"{type(exc).__name__}: {str(exc)[:2000]}"))
            return None
        self.status.append((name, "ok", None))
        return rows


# National job ---------------------------------------------------------------


def world_reports(
    spark: SparkSession, rates: DataFrame, run: str, as_of: dt.datetime, runner: ReportRunner, names: dict, anchors_first: bool = False
) -> None:
    """The country report and those of its derived reports that ``names`` holds."""
    state: dict[str, object] = {}

    def country() -> DataFrame:
        rows = store(world.country_incidence(rates, as_of), f"{run}/{names['country']}/rows")
        if anchors_first:
            collect_anchors(anchor_dates(rows))
        publish_wide_csv(rows, f"{run}/{names['country']}/csv")
        state["rows"] = rows
        runner.results.append(_as_result(rows, names["country"]))
        return rows

    def latest() -> DataFrame:
        rows = store(world.world_latest(state["rows"]), f"{run}/{names['latest']}/rows")
        publish_world_series(rows, f"{run}/{names['latest']}")
        runner.results.append(_as_result(rows, names["latest"]))
        return rows

    def history() -> DataFrame:
        rows = store(world.world_history(state["rows"]), f"{run}/{names['history']}/rows")
        publish_world_series(rows, f"{run}/{names['history']}")
        runner.results.append(_as_result(rows.withColumn("location", F.lit(world.WORLD)), names["history"]))
        return rows

    def lookback() -> DataFrame:
        table = lookback_table(state["rows"], collect_anchors(anchor_dates(state["rows"])))
        rows = store(table, f"{run}/{names['lookback']}/rows")
        publish_lookback(rows, f"{run}/{names['lookback']}")
        runner.results.append(_as_result(rows, names["lookback"]))
        return rows

    runner.run(names["country"], country)
    for key, step in (("latest", latest), ("history", history), ("lookback", lookback)):
        if key in names:
            runner.run(names[key], step, needs=(names["country"],))


def raise_failures(runner: ReportRunner) -> None:
    failed = [s for s in runner.status if s[1] != "ok"]
    if failed:
        raise RuntimeError("; ".join(f"{n}: {e}" for n, _, e in failed))


def world_incidence_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Country report, then latest World value, World series and look-back
    table from the stored country rows.  Too short a history fails the job
    before any report is written.  Result tagged ``incidence``, ``latest``,
    ``history`` and ``lookback``."""
    out = out or default_output(spark)
    run = new_version(out, as_of)
    runner = ReportRunner()
    names = {"country": "incidence", "latest": "latest", "history": "history", "lookback": "lookback"}
    world_reports(spark, read_table(spark, tables_dir, "country_rates"), f"{run}/world", as_of, runner, names, anchors_first=True)
    raise_failures(runner)
    write_status(spark, f"{run}/world", runner.status)
    record_version(spark, out, as_of, "world", f"{run}/world")
    return _union(runner.results, spark)


# US job ---------------------------------------------------------------------


def us_reports(spark: SparkSession, reports: DataFrame, census: DataFrame, run: str, as_of: dt.datetime, runner: ReportRunner, names: dict) -> None:
    first = first_kept_date(as_of, us.RETENTION_DAYS, inclusive=False)
    state: dict[str, DataFrame] = {}

    def joined() -> DataFrame:
        if "joined" not in state:
            lines = us.coded_lines(us.unstamped_window_lines(reports, as_of))
            joined = us.by_county(us.joined_lines(lines, census), reports)
            state["joined"] = store(us.joined_days(joined), f"{run}/_work/us_joined")
        return state["joined"]

    def states() -> DataFrame:
        totals = us.state_daily_totals(joined()).withColumnRenamed("confirmed", "cases")
        detail = us.incidence_detail(totals, "state")
        labels = totals.select("state")
        report = trailing_days(detail, first).select(F.col("state").alias("location"), "date", "incidence")
        rows = publish_report(report, f"{run}/{names['state']}", labels)
        runner.results.append(_as_result(rows, names["state"]))
        return rows

    def counties() -> DataFrame:
        panel = us.county_daily_panel(us.by_county(joined(), joined())).withColumnRenamed("confirmed", "cases")
        detail = us.incidence_detail(panel, "combined_key")
        labels = joined().where(~F.col("unassigned")).select("combined_key")
        report = trailing_days(detail, first).select(F.col("combined_key").alias("location"), "date", "incidence")
        rows = publish_report(report, f"{run}/{names['county']}", labels)
        runner.results.append(_as_result(rows, names["county"]))
        return rows

    for key, step in (("state", states), ("county", counties)):
        if key in names:
            runner.run(names[key], step)


def tagged_rows(spark: SparkSession, runner: ReportRunner) -> DataFrame:
    """The rows of all reports that a runner ran, tagged by ``level``."""
    return _drop_slot(_union(runner.results, spark))


def _drop_slot(df: DataFrame, level_name: str = "level") -> DataFrame:
    return df.select(F.col("report").alias(level_name), "location", "date", "incidence")


def us_incidence_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """State and county reports from one scan of the daily files and the
    census; every daily file of the run must exist.  Tagged ``state`` and
    ``county``."""
    reports = read_table(spark, tables_dir, "county_reports")
    return us_incidence(spark, reports, read_table(spark, tables_dir, "county_population"), as_of, out)


def us_incidence(spark: SparkSession, reports: DataFrame, census: DataFrame, as_of: dt.datetime, out: str | None = None) -> DataFrame:
    """The US job on any source of report lines and census rows."""
    out = out or default_output(spark)
    run = new_version(out, as_of)
    runner = ReportRunner()
    us_reports(spark, reports, census, f"{run}/us", as_of, runner, {"state": "state", "county": "county"})
    raise_failures(runner)
    write_status(spark, f"{run}/us", runner.status)
    record_version(spark, out, as_of, "us", f"{run}/us")
    return _drop_slot(_union(runner.results, spark))


# Municipal job --------------------------------------------------------------


def mx_reports(spark: SparkSession, feed: DataFrame, catalogue: DataFrame, run: str, as_of: dt.datetime, runner: ReportRunner, names: dict) -> None:
    first = first_kept_date(as_of, mexico.RETENTION_DAYS, inclusive=False)
    state: dict[str, DataFrame] = {}

    def panel() -> DataFrame:
        if "panel" not in state:
            long = mexico.cumulative_panel(mexico.daily_long(feed, catalogue, as_of))
            state["panel"] = store(long, f"{run}/_work/mx_panel")
        return state["panel"]

    def towns() -> DataFrame:
        snap = mexico.snapshot_rows(feed, as_of).select(*mexico.ID_COLUMNS)
        places = mexico.municipalities(snap, catalogue)
        require_no_rows(mexico.label_conflicts(places.select("cve_ent", "location")), "two municipal codes share one label")
        detail = rolling_change(panel(), "cve_ent", "confirmed", rows=14, out="last14")
        detail = detail.withColumn("incidence", per_capita_rate("last14", "poblacion", multiply_first=True))
        labels = places.select("location")
        report = trailing_days(detail, first).select("location", "date", "incidence")
        rows = publish_report(report, f"{run}/{names['municipality']}", labels)
        runner.results.append(_as_result(rows, names["municipality"]))
        return rows

    def states() -> DataFrame:
        totals = sum_to_parent(panel(), ["state", "date"], {"cases": "confirmed", "population": "poblacion"})
        detail = rolling_change(totals, "state", "cases", rows=14, out="last14")
        detail = detail.withColumn("incidence", per_capita_rate("last14", "population", multiply_first=True))
        labels = totals.select("state")
        report = trailing_days(detail, first).select(F.col("state").alias("location"), "date", "incidence")
        rows = publish_report(report, f"{run}/{names['state']}", labels)
        runner.results.append(_as_result(rows, names["state"]))
        return rows

    for key, step in (("municipality", towns), ("state", states)):
        if key in names:
            runner.run(names[key], step)


def mx_incidence_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Municipal and state reports from the one snapshot chosen by the run
    time; the state report sums the untrimmed municipal panel.  Tagged
    ``municipality`` and ``state``."""
    out = out or default_output(spark)
    run = new_version(out, as_of)
    runner = ReportRunner()
    feed = read_table(spark, tables_dir, "municipal_daily")
    catalogue = read_table(spark, tables_dir, "state_codes")
    mx_reports(spark, feed, catalogue, f"{run}/mx", as_of, runner, {"municipality": "municipality", "state": "state"})
    raise_failures(runner)
    write_status(spark, f"{run}/mx", runner.status)
    record_version(spark, out, as_of, "mx", f"{run}/mx")
    return _drop_slot(_union(runner.results, spark))


# Provincial job -------------------------------------------------------------


def ca_reports(spark: SparkSession, feed: DataFrame, run: str, as_of: dt.datetime, runner: ReportRunner, names: dict) -> None:
    def provinces() -> DataFrame:
        all_rows = canada.rates_long(feed)
        labels = all_rows.select("location")
        first = first_kept_date(as_of, canada.RETENTION_DAYS, inclusive=False)
        rows = publish_report(trailing_days(all_rows, first), f"{run}/{names['province']}", labels)
        runner.results.append(_as_result(rows, names["province"]))
        return rows

    runner.run(names["province"], provinces)


# All feeds ------------------------------------------------------------------

REFRESH_REPORTS = (
    "country",
    "world_latest",
    "world_history",
    "country_lookback",
    "us_state",
    "us_county",
    "mx_municipality",
    "mx_state",
    "ca_province",
)


def daily_refresh_all(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """All nine reports of one run time.  A failing report (missing file,
    unknown code, ...) fails only itself and the reports built on it; the
    status table records which failed and why.  Rerunning the same run time
    gives a new version with the same rows."""
    out = out or default_output(spark)
    run = new_version(out, as_of) + "/all"
    runner = ReportRunner()
    t = partial(read_table, spark, tables_dir)
    world_reports(
        spark,
        t("country_rates"),
        run,
        as_of,
        runner,
        {"country": "country", "latest": "world_latest", "history": "world_history", "lookback": "country_lookback"},
    )
    us_reports(spark, t("county_reports"), t("county_population"), run, as_of, runner, {"state": "us_state", "county": "us_county"})
    mx_reports(
        spark, t("municipal_daily"), t("state_codes"), run, as_of, runner, {"municipality": "mx_municipality", "state": "mx_state"}
    )
    ca_reports(spark, t("province_rates"), run, as_of, runner, {"province": "ca_province"})
    write_status(spark, run, runner.status)
    record_version(spark, out, as_of, "all", run)
    return _union(runner.results, spark)


def read_status(spark: SparkSession, out: str, as_of: dt.datetime) -> DataFrame:
    return spark.read.parquet(f"{latest_version(spark, out, as_of, 'all')}/_status")


def common_incidence_panel(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """The six location-level reports as one table partitioned by level,
    replaced whole per run, and read back."""
    t = partial(read_table, spark, tables_dir)
    panel = common.incidence_panel(
        t("country_rates"), t("county_reports"), t("county_population"), t("municipal_daily"), t("state_codes"),
        t("province_rates"), as_of,
    )
    out = out or default_output(spark)
    path = new_version(out, as_of) + "/common_panel"
    panel.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("level").parquet(path)
    record_version(spark, out, as_of, "common_panel", path)
    return spark.read.parquet(path).select("level", "location", "date", "incidence")


# Published reports read back ------------------------------------------------


def world_summary_from_published(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Publish the country report as a wide CSV, read it back (ignoring an
    ``id`` column) and derive the latest World value, the World series and
    the look-back table, each written as CSV."""
    out = out or default_output(spark)
    run = new_version(out, as_of) + "/published"
    report = store(world.country_incidence(read_table(spark, tables_dir, "country_rates"), as_of), f"{run}/country/rows")
    publish_wide_csv(report, f"{run}/country/csv")
    long = store(read_wide_report(spark, f"{run}/country/csv"), f"{run}/_work/country_read_back")
    anchors = collect_anchors(anchor_dates(long))
    latest = store(world.world_latest(long), f"{run}/latest/rows")
    publish_world_series(latest, f"{run}/latest")
    history = store(world.world_history(long), f"{run}/history/rows")
    publish_world_series(history, f"{run}/history")
    lookback = store(lookback_table(long, anchors), f"{run}/lookback/rows")
    publish_lookback(lookback, f"{run}/lookback")
    record_version(spark, out, as_of, "published", run)
    return _union(
        [
            _as_result(latest, "latest"),
            _as_result(history.withColumn("location", F.lit(world.WORLD)), "history"),
            _as_result(lookback, "lookback"),
        ],
        spark,
    )


def wide_report_publish(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish the US state report as a wide CSV and read it back
    as long rows: the round trip of the publisher."""
    folder = fresh_dir(spark, "wide-report")
    report = us.state_incidence(
        read_table(spark, tables_dir, "county_reports"), read_table(spark, tables_dir, "county_population"), as_of
    )
    publish_wide_csv(store(report, f"{folder}/rows"), f"{folder}/csv")
    return read_wide_report(spark, f"{folder}/csv")


# Municipal panel upserts ----------------------------------------------------


def merge_new_snapshots(feed: DataFrame, panel_dir: str) -> DataFrame:
    """Brings the panel stored below ``panel_dir`` up to date with all snapshots in ``feed``, and returns it.

    The snapshots not applied before are merged in one pass, in whatever order
    they arrive, into a new version of the panel.  Only then are they recorded
    in ``_applied``: a run that stops midway changes nothing, and one without new
    snapshots writes nothing.
    """
    spark = feed.sparkSession
    try:
        # One snapshot a day at most.
        applied = {r["snapshot"]: r["version"] for r in spark.read.parquet(f"{panel_dir}/_applied").collect()}
    except AnalysisException:
        applied = {}
    panel = spark.read.parquet(f"{panel_dir}/{max(applied.values())}") if applied else None
    new = sorted({r[0] for r in feed.select("snapshot").distinct().collect()} - set(applied))
    if not new:
        return mexico.merge_snapshots(None, feed.limit(0)) if panel is None else panel
    version = f"{len(applied):06d}-{uuid.uuid4().hex[:12]}"
    merged = store(mexico.merge_snapshots(panel, feed.where(F.col("snapshot").isin(new))), f"{panel_dir}/{version}")
    record = spark.createDataFrame([(snapshot, version) for snapshot in new], "snapshot string, version string")
    record.coalesce(1).write.mode("append").parquet(f"{panel_dir}/_applied")
    return merged


def mx_snapshot_panel_merge(spark: SparkSession, tables_dir: str, panel_dir: str | None = None) -> DataFrame:
    """The long daily panel after all snapshots of the municipal feed, later ones replacing earlier values."""
    return merge_new_snapshots(read_table(spark, tables_dir, "municipal_daily"), panel_dir or fresh_dir(spark, "mx-panel"))
