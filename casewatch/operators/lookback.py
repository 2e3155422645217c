"""Look-back table: each location's value at nine anchor dates.

Anchors are shared by all locations and come from the report's distinct
dates, numbered from the end (the last date L is position 1):

* slots 1-6, calendar rule: L minus 12, 9, 6, 3, 2 and 1 months (clamped to
  the month's end), used only when all six are report dates;
* otherwise all six switch to positions: the first date, then 271, 181, 91,
  61 and 31;
* slots 7-9 are always positions 15, 8 and 1.

Fewer than 15 dates, or fewer than 271 when the fallback applies, fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.expressions import quoted_name, sql_literal

# Calendar months before the last date, for slots 1 to 6.
CALENDAR_MONTHS = (12, 9, 6, 3, 2, 1)
# Positions from the end for slots 2 to 6 when the calendar rule fails
# (slot 1 then takes the first date).
FALLBACK_POSITIONS = (271, 181, 91, 61, 31)
# Positions from the end for slots 7 to 9.
RECENT_POSITIONS = (15, 8, 1)

SLOTS = 9


def anchor_dates(report: DataFrame, date_col: str = "date") -> DataFrame:
    """Nine rows ``(slot, anchor_date, branch)`` for ``report``'s dates.

    The work runs over the distinct dates only (a few hundred rows, bounded
    by the calendar), so ordering them in one task is cheap.  The rule is
    stated as SQL expressions, which Spark parses once instead of receiving
    one object per sub-expression.
    """
    dates = report.select(F.col(quoted_name(date_col)).alias("d")).where(F.col("d").isNotNull()).distinct()
    ranked = dates.withColumn("pos", F.expr("row_number() OVER (ORDER BY d DESC)"))
    positions = sorted(set(FALLBACK_POSITIONS) | set(RECENT_POSITIONS))
    stats = ranked.selectExpr(
        "count(1) AS n",
        "min(d) AS first",
        "max(d) AS last",
        "collect_list(d) AS days",
        *[f"max(CASE WHEN pos = {p} THEN d END) AS p{p}" for p in positions],
    )
    calendar = "(" + " AND ".join(f"array_contains(days, add_months(last, -{m}))" for m in CALENDAR_MONTHS) + ")"
    fallback = ["first"] + [f"p{p}" for p in FALLBACK_POSITIONS]
    slots = [f"CASE WHEN {calendar} THEN add_months(last, -{m}) ELSE {f} END" for m, f in zip(CALENDAR_MONTHS, fallback)]
    slots += [f"p{p}" for p in RECENT_POSITIONS]
    guard = (
        f"CASE WHEN n < {RECENT_POSITIONS[0]} "
        f"THEN raise_error('look-back needs at least {RECENT_POSITIONS[0]} report dates') "
        f"WHEN NOT {calendar} AND n < {FALLBACK_POSITIONS[0]} "
        f"THEN raise_error('look-back fallback needs at least {FALLBACK_POSITIONS[0]} report dates') "
        "ELSE {} END"
    )
    pairs = ", ".join(f"{i}, CAST({guard.format(v)} AS DATE)" for i, v in enumerate(slots, start=1))
    return stats.selectExpr(
        f"stack({len(slots)}, {pairs}) AS (slot, anchor_date)",
        f"CASE WHEN {calendar} THEN 'calendar' ELSE 'fallback' END AS branch",
    )


def lookback_table(
    report: DataFrame,
    anchors: list,
    key: str = "location",
    value: str = "incidence",
    date_col: str = "date",
) -> DataFrame:
    """One row per ``key`` of ``report`` and slot: the anchor date and the
    key's value on it (NULL if it has none).  ``anchors`` are the nine
    ``(slot, anchor_date)`` pairs, a bounded list fixed before the scan.

    Every key of the report appears, even one with no row on any anchor.
    """
    pairs = sorted((int(s), a) for s, a in anchors)
    if len(pairs) != SLOTS:
        raise ValueError(f"expected {SLOTS} anchors, got {len(pairs)}")
    k, d, v = quoted_name(key), quoted_name(date_col), quoted_name(value)
    per_key = report.groupBy(key).agg(
        *[F.expr(f"max(CASE WHEN {d} = {sql_literal(a)} THEN {v} END) AS _v{s}") for s, a in pairs]
    )
    cells = ", ".join(f"{s}, CAST({sql_literal(a)} AS DATE), _v{s}" for s, a in pairs)
    return per_key.selectExpr(k, f"stack({len(pairs)}, {cells}) AS (slot, anchor_date, {v})")


def collect_anchors(anchors: DataFrame) -> list[tuple[int, object]]:
    """The nine anchors on the driver (running the in-plan length checks)."""
    return [(r["slot"], r["anchor_date"]) for r in anchors.select("slot", "anchor_date").collect()]
