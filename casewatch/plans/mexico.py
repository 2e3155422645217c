"""Municipal daily-case snapshots: municipality and state incidence.

Each snapshot is wide (one column ``dyyyyMMdd`` per day, new cases) and
holds the whole history.  A run picks one snapshot by its run time, looks up
each municipality's state once (before unpivoting, one row per
municipality), unpivots the days, and computes per municipality a running
total and its 14-row change.  States sum the municipal running totals of the
untrimmed panel before their own window.

Plan shape: one scan with the snapshot filter pushed down, a broadcast
catalogue join, a narrow unpivot, one shuffle by ``cve_ent`` shared by the
running total and the 14-row change, and a partial aggregate plus a small
shuffle by state.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.dates import first_kept_date, snapshot_key
from casewatch.functions.expressions import location_label, parent_code, per_capita_rate, quoted_name
from casewatch.operators.checks import FeedError, require_no_rows, require_rows
from casewatch.operators.joins import lookup_region
from casewatch.operators.reshape import unpivot_panel
from casewatch.operators.panel import rolling_change, running_total, sum_to_parent, tag, trailing_days

# Day columns of a snapshot: ``d`` then the date as yyyyMMdd.
DAY_COLUMN = re.compile(r"^d([0-9]{8})$")
# Municipal and state reports keep dates after as_of minus this many days.
RETENTION_DAYS = 367
COUNTRY_SUFFIX = "Mexico"
ID_COLUMNS = ("cve_ent", "poblacion", "nombre")


def day_columns(feed: DataFrame, before: dt.date | None = None) -> list[tuple[str, dt.date]]:
    """The feed's day columns (name, date), dated before ``before``."""
    out = []
    for name in feed.columns:
        m = DAY_COLUMN.match(name)
        if m:
            day = dt.datetime.strptime(m.group(1), "%Y%m%d").date()
            if before is None or day < before:
                out.append((name, day))
    return sorted(out, key=lambda x: x[1])


def snapshot_rows(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The rows of the snapshot a run at ``as_of`` uses: today's from 21:00,
    otherwise yesterday's.  No older snapshot is tried; none fails."""
    key = snapshot_key(as_of)
    rows = feed.where(F.col("snapshot") == F.lit(key))
    require_rows(rows.select("snapshot"), f"municipal snapshot {key} is missing")
    return rows


def municipalities(snapshot: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per municipality of a snapshot with its state name and label;
    an unknown state code fails the job."""
    named = lookup_region(
        snapshot.withColumn("_state_code", parent_code("cve_ent")),
        "_state_code",
        catalogue,
        "code",
        "state",
        "state",
    ).drop("_state_code")
    # The code is read by every use of the rows, so none passes an unknown state.
    named = named.withColumn("cve_ent", F.when(F.col("state").isNotNull(), F.col("cve_ent")))
    return named.withColumn(
        "location", location_label(F.col("nombre"), ", ", F.col("state"), f", {COUNTRY_SUFFIX}")
    )


def label_conflicts(places: DataFrame) -> DataFrame:
    """Labels carried by two or more codes, with those codes ascending."""
    return (
        places.groupBy("location")
        .agg(F.sort_array(F.collect_set("cve_ent")).alias("codes"))
        .where(F.size("codes") > 1)
    )


def daily_long(feed: DataFrame, catalogue: DataFrame, as_of: dt.datetime, check_labels: bool = False) -> DataFrame:
    """One row per municipality and day column dated before the snapshot:
    ``cve_ent, date, daily, poblacion, state, location``."""
    key = snapshot_key(as_of)
    snap_day = dt.datetime.strptime(key, "%Y%m%d").date()
    days = day_columns(feed, before=snap_day)
    # The unpivot names the day columns it reads; the scan prunes the rest.
    places = municipalities(snapshot_rows(feed, as_of), catalogue)
    if check_labels:
        require_no_rows(
            label_conflicts(places.select("cve_ent", "location")),
            "two municipal codes share one label",
        )
    ids = ["cve_ent", "poblacion", "state", "location"]
    long = unpivot_panel(places, ids, [name for name, _ in days], "date", "daily", keys=[d for _, d in days])
    return long.select(
        F.col("cve_ent").cast("long").alias("cve_ent"),
        "date",
        F.col("daily").cast("long").alias("daily"),
        F.col("poblacion").cast("long").alias("poblacion"),
        "state",
        "location",
    )


def cumulative_panel(long: DataFrame) -> DataFrame:
    """Adds ``confirmed``: the running total per municipality by date, NULL
    on a blank day and resuming after it."""
    return running_total(long, "cve_ent", "daily", out="confirmed")


def municipality_detail(feed: DataFrame, catalogue: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Untrimmed municipal panel with running totals, 14-row change and
    incidence ``last14*1000/poblacion``."""
    panel = cumulative_panel(daily_long(feed, catalogue, as_of, check_labels=True))
    panel = rolling_change(panel, "cve_ent", "confirmed", rows=14, out="last14")
    return panel.withColumn("incidence", per_capita_rate("last14", "poblacion", multiply_first=True))


def municipality_incidence_all_dates(feed: DataFrame, catalogue: DataFrame, as_of: dt.datetime) -> DataFrame:
    return municipality_detail(feed, catalogue, as_of).select("cve_ent", "location", "date", "incidence")


def municipality_incidence(feed: DataFrame, catalogue: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per municipality label and date after ``as_of`` minus 367 days."""
    first = first_kept_date(as_of, RETENTION_DAYS, inclusive=False)
    detail = municipality_detail(feed, catalogue, as_of)
    return trailing_days(detail, first).select("location", "date", "incidence")


def state_daily_totals(feed: DataFrame, catalogue: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per state and date over the untrimmed panel: summed running totals
    (NULLs skipped, all NULL gives 0) and summed populations."""
    panel = cumulative_panel(daily_long(feed, catalogue, as_of))
    totals = sum_to_parent(panel, ["state", "date"], {"confirmed": "confirmed", "population": "poblacion"})
    return totals.select(
        "state",
        "date",
        F.col("confirmed").cast("long").alias("confirmed"),
        F.col("population").cast("long").alias("population"),
    )


def state_incidence_detail(feed: DataFrame, catalogue: DataFrame, as_of: dt.datetime) -> DataFrame:
    first = first_kept_date(as_of, RETENTION_DAYS, inclusive=False)
    totals = state_daily_totals(feed, catalogue, as_of).withColumnRenamed("confirmed", "cases")
    detail = rolling_change(totals, "state", "cases", rows=14, out="last14")
    detail = detail.withColumn("incidence", per_capita_rate("last14", "population", multiply_first=True))
    return trailing_days(detail, first).select(
        F.col("state").alias("location"), "date", "cases", "population", "last14", "incidence"
    )


def state_incidence(feed: DataFrame, catalogue: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per state (bare name) and date after ``as_of`` minus 367 days."""
    return state_incidence_detail(feed, catalogue, as_of).select("location", "date", "incidence")


def municipal_labels(feed: DataFrame, catalogue: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The labels of the chosen snapshot (all dates), for report headers."""
    return municipalities(snapshot_rows(feed, as_of).select(*ID_COLUMNS), catalogue).select("location")


def state_labels(feed: DataFrame, catalogue: DataFrame, as_of: dt.datetime) -> DataFrame:
    return municipalities(snapshot_rows(feed, as_of).select(*ID_COLUMNS), catalogue).select(
        F.col("state").alias("location")
    )


def incidence_by_level(feed: DataFrame, catalogue: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Both municipal reports of one run, tagged ``municipality`` and
    ``state``."""
    towns = tag(municipality_incidence(feed, catalogue, as_of), level="municipality")
    states = tag(state_incidence(feed, catalogue, as_of), level="state")
    return towns.unionByName(states).select("level", "location", "date", "incidence")


def label_conflicts_for_run(feed: DataFrame, catalogue: DataFrame, as_of: dt.datetime) -> DataFrame:
    snap = snapshot_rows(feed, as_of).select(*ID_COLUMNS)
    conflicts = label_conflicts(municipalities(snap, catalogue))
    return conflicts.select("location", F.col("codes").cast("array<bigint>").alias("codes"))


def unknown_state_codes(feed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct codes, over all snapshots, whose state part has no entry in
    the catalogue."""
    codes = feed.select(F.col("cve_ent").cast("long").alias("cve_ent")).distinct()
    codes = codes.withColumn("state_code", parent_code("cve_ent"))
    known = catalogue.select(F.col("code").cast("long").alias("state_code"))
    return codes.join(known, "state_code", "left_anti").select("cve_ent", "state_code")


def all_snapshots_long(feed: DataFrame) -> DataFrame:
    """Every snapshot unpivoted: one row per snapshot, code and day column
    dated before that snapshot's date."""
    days = day_columns(feed)
    long = unpivot_panel(
        feed, ["snapshot", *ID_COLUMNS], [name for name, _ in days], "date", "daily", keys=[d for _, d in days]
    )
    long = long.select(
        "snapshot",
        F.col("cve_ent").cast("long").alias("cve_ent"),
        "date",
        F.col("daily").cast("long").alias("daily"),
        F.col("poblacion").cast("long").alias("poblacion"),
        "nombre",
    )
    return long.where(F.col("date") < F.to_date("snapshot", "yyyyMMdd"))


def snapshot_revisions(feed: DataFrame) -> DataFrame:
    """Day values that changed from one snapshot to the next (by snapshot
    text), for codes in both and days the earlier one covers; a NULL against
    a value counts as a change.  Tagged with the later snapshot.

    Snapshots meet as whole rows, and only the changed days become rows.
    """
    snaps = feed.select("snapshot").distinct()
    pairs = snaps.select(
        F.col("snapshot").alias("earlier"), F.lead("snapshot").over(Window.orderBy("snapshot")).alias("snapshot")
    ).where("snapshot IS NOT NULL")
    days = day_columns(feed)
    counts = ", ".join(f"CAST({quoted_name(name)} AS BIGINT)" for name, _ in days)
    rows = feed.select("snapshot", F.col("cve_ent").cast("long").alias("cve_ent"), F.expr(f"array({counts})").alias("counts"))
    old = rows.withColumnsRenamed({"snapshot": "earlier", "counts": "old_counts"}).join(pairs, "earlier")
    dates = ", ".join(f"DATE'{day}'" for _, day in days)
    changed = f"""inline(filter(
        transform(array({dates}), (day, i) -> struct(day AS date, old_counts[i] AS old, counts[i] AS new)),
        d -> d.date < to_date(earlier, 'yyyyMMdd') AND NOT (d.old <=> d.new)
    ))"""
    return rows.join(old, ["snapshot", "cve_ent"]).selectExpr("snapshot", "cve_ent", changed)


def merge_snapshots(panel: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Upsert snapshot rows into a long panel keyed by ``(cve_ent, date)``.

    For every key the row of the latest snapshot wins, including a NULL
    value; keys a later snapshot lacks keep their old row.  Applying a
    snapshot twice changes nothing.  One partial aggregate, no sort.
    """
    cols = ["cve_ent", "date", "daily", "poblacion", "nombre", "snapshot"]
    rows = all_snapshots_long(snapshots).select(*cols)
    if panel is not None:
        rows = panel.select(*cols).unionByName(rows)
    latest = F.max_by(F.struct("daily", "poblacion", "nombre", "snapshot"), F.col("snapshot"))
    merged = rows.groupBy("cve_ent", "date").agg(latest.alias("_r"))
    return merged.select("cve_ent", "date", "_r.daily", "_r.poblacion", "_r.nombre", "_r.snapshot")


__all__ = [
    "FeedError",
    "all_snapshots_long",
    "cumulative_panel",
    "daily_long",
    "day_columns",
    "incidence_by_level",
    "label_conflicts",
    "label_conflicts_for_run",
    "merge_snapshots",
    "municipal_labels",
    "municipalities",
    "municipality_detail",
    "municipality_incidence",
    "municipality_incidence_all_dates",
    "snapshot_revisions",
    "snapshot_rows",
    "state_daily_totals",
    "state_incidence",
    "state_incidence_detail",
    "state_labels",
    "unknown_state_codes",
]
