"""US county reports: state and county incidence.

Daily files hold cumulative counts per county line.  A run reads the files
of D-384 to D-2 and checks that each is present, keeps US lines, repairs a
blank county code from the smallest code seen for the same combined key,
joins the census on the code (unmatched lines vanish), sums per county or
state and date, and takes the 14-row change per location.

Scale: a line with a code goes straight to the census, a broadcast dimension
(size-checked).  Only lines without a code are shuffled to meet the smallest
code of their key, and those are collapsed first.  States shuffle only their
daily totals.  Counties have hardly more lines than daily totals, so their lines
are dealt once, into tasks of equal size that sum them and take the 14-row change.

Lines may carry ``runs``, the dates of the runs that see them, when several runs
are computed in one plan.  They are not repeated per run: the totals are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.dates import first_kept_date, report_file_dates
from casewatch.functions.expressions import per_capita_rate
from casewatch.operators.checks import FeedError
from casewatch.operators.panel import (
    dealt,
    latest_record,
    previous_row_change,
    rolling_change,
    sum_to_parent,
    tag,
    trailing_days,
)
from casewatch.sources.census import keyed_census
from casewatch.sources.county_reports import (
    FILE_DATE_FORMAT,
    file_key,
    report_date_of,
    require_daily_files,
    us_lines,
    with_report_date,
)
from casewatch.sources.file_versions import of_versions

# State and county reports keep dates after as_of minus this many days.
RETENTION_DAYS = 369
# County name of a state's catch-all line: counted for the state, not
# published as a county.
UNASSIGNED = "Unassigned"


def window_lines(reports: DataFrame, as_of: dt.datetime, check_files: bool = True) -> DataFrame:
    """US lines of the files a run at ``as_of`` reads (D-384 to D-2), each
    stamped with its file's date; a missing file fails the run."""
    first, last = report_file_dates(as_of)
    if check_files:
        require_daily_files(reports, first, last)
    return us_lines(reports, first, last)


def unstamped_window_lines(reports: DataFrame, as_of: dt.datetime) -> DataFrame:
    """As ``window_lines`` but keyed by file, for collapsing before the
    report date is parsed."""
    first, last = report_file_dates(as_of)
    require_daily_files(reports, first, last)
    return us_lines(reports, first, last, stamp=False)


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Row-level key repair: ``fips_filled`` is the line's code, else the
    smallest code of its combined key in ``lines``.  Lines without a
    combined key are dropped.  The per-key minimum is a partial aggregate
    joined back, so no key's lines are gathered in one task."""
    lines = lines.where(F.col("combined_key").isNotNull())
    smallest = lines.groupBy("combined_key").agg(F.min("fips").alias("_min_fips"))
    out = lines.join(smallest, "combined_key", "left")
    filled = F.coalesce(F.col("fips"), F.col("_min_fips")).cast("long")
    return out.select(
        "report_date", "combined_key", "province_state", "admin2", filled.alias("fips_filled"), "confirmed"
    )


def collapsed_lines(lines: DataFrame) -> DataFrame:
    """Lines collapsed per key, file, code, state and unassigned flag.

    ``confirmed`` is the sum over the collapsed lines (NULL only if all were
    NULL) and ``lines`` how many there were, so that each repeated line still
    counts once in every sum.
    """
    groups = ("combined_key", file_key(lines), "fips", "province_state", "unassigned")
    return _counted(lines).groupBy(*groups).agg(F.sum("confirmed").alias("confirmed"), F.sum("lines").alias("lines"))


def _counted(lines: DataFrame) -> DataFrame:
    """Lines with a combined key, each counting once unless collapsed before."""
    lines = lines.where(F.col("combined_key").isNotNull())
    if "lines" in lines.columns:
        return lines
    unassigned = F.coalesce(F.col("admin2") == F.lit(UNASSIGNED), F.lit(False))
    return lines.withColumns({"unassigned": unassigned, "lines": F.lit(1).cast("long")})


def coded_lines(lines: DataFrame) -> DataFrame:
    """Adds ``fips_filled``: a line's code, or else the smallest one of its combined key.

    Lines may be collapsed or not; those without a code come back collapsed.
    With ``runs``, codes are taken from the lines that the same run sees, and a
    line without a code is repeated for each of its runs.
    """
    lines = _counted(lines)
    runs = ["runs"] if "runs" in lines.columns else []
    columns = ["combined_key", file_key(lines), "province_state", "unassigned", *runs]
    known, blank = lines.where("fips IS NOT NULL"), lines.where("fips IS NULL")
    blank = blank.groupBy(*columns).agg(F.sum("confirmed").alias("confirmed"), F.sum("lines").alias("lines"))
    smallest = known.groupBy("combined_key", *runs).agg(F.min("fips").alias("fips"))
    match = ["combined_key"]
    if runs:
        match.append("run")
        smallest = smallest.withColumn("run", F.explode("runs")).groupBy(*match).agg(F.min("fips").alias("fips"))
        blank = blank.withColumn("run", F.explode("runs")).withColumn("runs", F.array("run"))
    out = [*columns, F.col("fips").cast("long").alias("fips_filled"), "confirmed", "lines"]
    return known.select(*out).unionByName(blank.join(smallest, match, "left").select(*out))


def with_filled_codes(names: DataFrame) -> DataFrame:
    """As ``coded_lines``, for the few distinct names and codes of each combined key."""
    filled = F.coalesce(F.col("fips"), F.min("fips").over(Window.partitionBy("combined_key"))).cast("long")
    return names.withColumn("fips_filled", filled)


def joined_lines(coded: DataFrame, census: DataFrame) -> DataFrame:
    """Coded lines joined (inner) to the keyed census on the repaired code;
    ``population`` counts the census population once per line."""
    dim = keyed_census(census).select(F.col("fips").alias("fips_filled"), "population")
    joined = coded.join(dim, "fips_filled", "inner")
    return joined.withColumn("population", F.col("population") * F.col("lines"))


def _daily_sums(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cases (NULL counts 0) and population per ``keys`` and date; file names are parsed after summing."""
    measures = {"confirmed": "confirmed", "population": "population"}
    totals = with_report_date(sum_to_parent(joined, [*keys, file_key(joined)], measures))
    numbers = [F.col(m).cast("long").alias(m) for m in measures]
    return totals.select(*keys, F.col("report_date").alias("date"), *numbers)


def joined_days(joined: DataFrame) -> DataFrame:
    """Joined lines summed per key, state, unassigned flag and date: what both reports can be made from."""
    groups = ("combined_key", file_key(joined), "province_state", "unassigned")
    sums = joined.groupBy(*groups).agg(F.sum("confirmed").alias("confirmed"), F.sum("population").alias("population"))
    return with_report_date(sums)


def county_daily_panel(joined: DataFrame) -> DataFrame:
    """Per combined key and date, without unassigned lines: summed cases
    (NULL counts 0) and census population."""
    return _daily_sums(joined.where(~F.col("unassigned")), ["combined_key"])


def state_daily_totals(joined: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per state and date over the lines joined that day (unassigned lines
    included): summed cases and covered population."""
    return _daily_sums(joined, [*keys, "province_state"]).withColumnRenamed("province_state", "state")


def incidence_detail(totals: DataFrame, key: str, keys: Sequence[str] = (), rows: int = 14, out: str = "last14") -> DataFrame:
    """Adds the ``rows``-row change of cumulative cases and incidence
    ``change/population*1000`` (NULL for a zero population)."""
    detail = rolling_change(totals, [*keys, key], "cases", rows=rows, out=out)
    return detail.withColumn("incidence", per_capita_rate(out, "population", multiply_first=False))


def _joined_for_run(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    return joined_lines(coded_lines(unstamped_window_lines(reports, as_of)), census)


def by_county(joined: DataFrame, lines: DataFrame) -> DataFrame:
    """Joined lines dealt by combined key; ``lines`` is the table they come from."""
    return dealt(joined, "combined_key", lines.count())


def _first(as_of: dt.datetime) -> dt.date:
    return first_kept_date(as_of, RETENTION_DAYS, inclusive=False)


def state_incidence_detail(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    totals = state_daily_totals(_joined_for_run(reports, census, as_of)).withColumnRenamed("confirmed", "cases")
    detail = incidence_detail(totals, "state")
    return trailing_days(detail, _first(as_of)).select(
        F.col("state").alias("location"), "date", "cases", "population", "last14", "incidence"
    )


def state_incidence(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per state and date after ``as_of`` minus 369 days."""
    return state_incidence_detail(reports, census, as_of).select("location", "date", "incidence")


def county_incidence_detail(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    panel = county_panel_for_run(reports, census, as_of).withColumnRenamed("confirmed", "cases")
    detail = incidence_detail(panel, "combined_key")
    return trailing_days(detail, _first(as_of)).select(
        F.col("combined_key").alias("location"), "date", "cases", "population", "last14", "incidence"
    )


def county_incidence(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per combined key and date after ``as_of`` minus 369 days, without
    unassigned lines."""
    return county_incidence_detail(reports, census, as_of).select("location", "date", "incidence")


def incidence_by_level(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Both US reports of one run from the same repaired, joined lines,
    tagged ``state`` and ``county``."""
    joined = _joined_for_run(reports, census, as_of)
    first = _first(as_of)
    states = incidence_detail(state_daily_totals(joined).withColumnRenamed("confirmed", "cases"), "state")
    counties = incidence_detail(county_daily_panel(by_county(joined, reports)).withColumnRenamed("confirmed", "cases"), "combined_key")
    states = tag(trailing_days(states, first).select(F.col("state").alias("location"), "date", "incidence"), level="state")
    counties = tag(
        trailing_days(counties, first).select(F.col("combined_key").alias("location"), "date", "incidence"),
        level="county",
    )
    return states.unionByName(counties).select("level", "location", "date", "incidence")


def all_dates_lines(reports: DataFrame) -> DataFrame:
    """US lines of every file in the feed, keyed by file; gaps between
    files are allowed and files not named by a date are skipped."""
    lines = us_lines(reports, stamp=False)
    return lines if "report_date" in lines.columns else lines.where(report_date_of("source_file").isNotNull())


def state_incidence_all_dates(reports: DataFrame, census: DataFrame) -> DataFrame:
    joined = joined_lines(coded_lines(all_dates_lines(reports)), census)
    totals = state_daily_totals(joined).withColumnRenamed("confirmed", "cases")
    return incidence_detail(totals, "state").select(F.col("state").alias("location"), "date", "incidence")


def county_incidence_all_dates(reports: DataFrame, census: DataFrame) -> DataFrame:
    joined = joined_lines(coded_lines(all_dates_lines(reports)), census)
    panel = county_daily_panel(by_county(joined, reports)).withColumnRenamed("confirmed", "cases")
    return incidence_detail(panel, "combined_key").select(
        F.col("combined_key").alias("location"), "date", "incidence"
    )


def county_panel_for_run(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``us_county_daily_panel``: combined_key, date, confirmed, population."""
    return county_daily_panel(by_county(_joined_for_run(reports, census, as_of), reports))


def state_totals_for_run(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    return state_daily_totals(_joined_for_run(reports, census, as_of))


def county_daily_new_cases(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Change of the cumulative count from the county's previous row."""
    panel = county_panel_for_run(reports, census, as_of)
    out = previous_row_change(panel, "combined_key", "confirmed", out="new_cases")
    return out.select("combined_key", "date", "new_cases")


def cumulative_decreases(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    """County days whose cumulative count is below the previous row's."""
    panel = county_panel_for_run(reports, census, as_of)
    out = previous_row_change(panel, "combined_key", "confirmed", out="_change", previous="previous")
    out = out.where(F.col("confirmed") < F.col("previous"))
    return out.select(
        "combined_key", "date", "previous", "confirmed", (F.col("previous") - F.col("confirmed")).alias("drop")
    )


def county_change_15_rows(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    """County incidence over a true 14 daily increments (15 rows)."""
    panel = county_panel_for_run(reports, census, as_of).withColumnRenamed("confirmed", "cases")
    detail = incidence_detail(panel, "combined_key", rows=15, out="last15")
    return trailing_days(detail, _first(as_of)).select(
        F.col("combined_key").alias("location"), "date", "last15", "incidence"
    )


def county_latest_incidence(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    return latest_record(county_incidence(reports, census, as_of), "location", ["incidence"])


def county_incidence_quantiles(reports: DataFrame, census: DataFrame, as_of: dt.datetime, accuracy: int = 10_000) -> DataFrame:
    """Per date: counties with a value, and approximate 50th, 90th and 99th
    percentiles (mergeable sketches; rank error about 1/accuracy)."""
    report = county_incidence(reports, census, as_of).where(F.col("incidence").isNotNull())
    q = F.percentile_approx("incidence", [0.5, 0.9, 0.99], accuracy)
    out = report.groupBy("date").agg(F.count("incidence").alias("counties"), q.alias("_q"))
    return out.select(
        "date",
        "counties",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# Sketch size for distinct county counts: 2^16 buckets, about 0.4% relative
# error; below a few thousand keys the sketch keeps exact hashes.
DISTINCT_SKETCH_LG_K = 16


def reporting_counties(reports: DataFrame) -> DataFrame:
    """Per report file with US lines: approximate distinct combined keys and
    the exact line count.  The sketches merge map-side."""
    lines = us_lines(reports)
    out = lines.groupBy("report_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("combined_key", DISTINCT_SKETCH_LG_K)).alias("keys"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.select("report_date", F.col("keys").cast("long"), F.col("rows").cast("long"))


def unmatched_report_keys(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Combined keys with lines lost at the census join: the smallest lost
    code (NULL if only blanks) and how many lines are lost."""
    coded = coded_lines(unstamped_window_lines(reports, as_of))
    codes = (
        keyed_census(census).select(F.col("fips").alias("fips_filled")).distinct().withColumn("_matched", F.lit(True))
    )
    marked = coded.join(codes, "fips_filled", "left")
    lost = marked.where(F.col("_matched").isNull())
    return lost.groupBy("combined_key").agg(
        F.min("fips_filled").alias("fips_filled"), F.sum("lines").cast("long").alias("lost_rows")
    )


def backfill_lines(reports: DataFrame, first_run: dt.date, last_run: dt.date, run_time: dt.time) -> DataFrame:
    """US lines with ``runs``, the run dates whose file range holds them.

    A line of file date r belongs to the runs R with R-384 <= r <= R-2, so
    every run sees exactly its own files.
    """
    first_as_of = dt.datetime.combine(first_run, run_time)
    last_as_of = dt.datetime.combine(last_run, run_time)
    lo, newest = report_file_dates(first_as_of)
    _, hi = report_file_dates(last_as_of)
    require_daily_files(reports, lo, hi)
    back_first, back_last = ((first_run - day).days for day in (lo, newest))
    days = reports.sparkSession.range((hi - lo).days + 1).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("report_date"))
    start = F.greatest(F.lit(first_run), F.date_add("report_date", back_last))
    stop = F.least(F.lit(last_run), F.date_add("report_date", back_first))
    files = days.select(
        "report_date", F.concat(F.date_format("report_date", FILE_DATE_FORMAT), F.lit(".csv")).alias("source_file"), F.sequence(start, stop).alias("runs")
    )
    key = file_key(reports)
    return us_lines(reports, lo, hi, stamp=False).join(files.select(key, "runs"), key)


def state_incidence_backfill(
    reports: DataFrame, census: DataFrame, first_run: dt.date, last_run: dt.date, run_time: dt.time = dt.time(12, 0)
) -> DataFrame:
    """The state report of every run date in a range, each as that day's
    run would have computed it, in one plan keyed by ``as_of_date``."""
    return _state_runs(backfill_lines(reports, first_run, last_run, run_time), census, dt.datetime.combine(first_run, run_time))


def _state_runs(lines: DataFrame, census: DataFrame, sample: dt.datetime) -> DataFrame:
    """The state report of each run that lines name in ``runs``; ``sample`` is the time of one run."""
    totals = state_daily_totals(joined_lines(coded_lines(lines), census), ["runs"])
    totals = totals.withColumn("as_of_date", F.explode("runs")).groupBy("as_of_date", "state", "date")
    totals = totals.agg(F.sum("confirmed").alias("cases"), F.sum("population").alias("population"))
    detail = incidence_detail(totals, "state", ["as_of_date"])
    keep_back = (sample.date() - _first(sample)).days
    kept = detail.where(F.col("date") >= F.date_sub("as_of_date", keep_back))
    return kept.select("as_of_date", F.col("state").alias("location"), "date", "incidence")


def state_incidence_revisions(lines: DataFrame, versions: DataFrame, census: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """State values that changed from one run to the next.

    ``runs`` are the times of daily runs, in order.  ``lines`` holds the US
    lines of all file versions and ``versions`` the one of each file that
    counts for a run's ``as_of_date``.  All runs are computed in one plan, in
    which each line names the runs that see its version.  A row that only one of two runs has is no revision.  A run without
    one of its daily files fails the job.
    """
    first_back, last_back = ((runs[0].date() - day).days for day in report_file_dates(runs[0]))
    seen = versions.where(F.date_diff("as_of_date", report_date_of("source_file")).between(last_back, first_back))
    found = {r["as_of_date"]: r["count"] for r in seen.groupBy("as_of_date").count().collect()}
    for run in runs:
        if missing := first_back - last_back + 1 - found.get(run.date(), 0):
            raise FeedError(f"{missing} daily report files missing for the run of {run.date()}")
    seen = seen.groupBy("source_file", "published", "delivery").agg(F.sort_array(F.collect_set("as_of_date")).alias("runs"))
    values = _state_runs(of_versions(lines, seen, "runs"), census, runs[0])
    previous = values.select(F.date_add("as_of_date", 1).alias("as_of_date"), "location", "date", F.col("incidence").alias("old_incidence"))
    both = values.withColumnRenamed("incidence", "new_incidence").join(previous, ["as_of_date", "location", "date"])
    changed = both.where(~F.col("old_incidence").eqNullSafe(F.col("new_incidence")))
    return changed.select("as_of_date", "location", "date", "old_incidence", "new_incidence")


def county_top_incidence(reports: DataFrame, census: DataFrame, as_of: dt.datetime, count: int = 10) -> DataFrame:
    """Per state, the counties with the highest latest incidence, from position 1.

    A county belongs to the first of the states that its lines in the run's
    files name.  Counties without a value or a state are left out; ties go by name.
    """
    latest = county_latest_incidence(reports, census, as_of).where("incidence IS NOT NULL")
    lines = us_lines(reports, *report_file_dates(as_of), stamp=False).where("province_state IS NOT NULL")
    states = lines.groupBy(F.col("combined_key").alias("location")).agg(F.min("province_state").alias("state"))
    best = Window.partitionBy("state").orderBy(F.desc("incidence"), "location")
    ranked = latest.join(states, "location").withColumn("position", F.row_number().over(best))
    return ranked.where(F.col("position") <= count).select("state", "position", "location", "date", "incidence")


def county_stretched_windows(reports: DataFrame, census: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Published county values that compare dates more than two weeks apart.

    The change covers 14 rows of a county, so days without a row stretch it.
    ``days`` counts both the first date and the last one.
    """
    panel = county_panel_for_run(reports, census, as_of).withColumnRenamed("confirmed", "cases")
    first = F.lag("date", 13).over(Window.partitionBy("combined_key").orderBy("date"))
    detail = trailing_days(incidence_detail(panel.withColumn("first_date", first), "combined_key"), _first(as_of))
    spans = detail.withColumn("days", F.date_diff("date", "first_date") + 1)
    found = spans.where("incidence IS NOT NULL AND days > 14")
    return found.select(F.col("combined_key").alias("location"), "date", "first_date", "days", "incidence")
