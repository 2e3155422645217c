"""Comparing a Spark result with DuckDB reference SQL over the same feeds."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb

from casewatch.sources.tables import FEEDS, table_path

SIGNIFICANT = 12


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{SIGNIFICANT}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in (*FEEDS, "republished_reports"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str | None:
    """``None`` when both sides hold the same rows (as a multiset, doubles
    compared to 12 significant digits), else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_s}; only sql: {only_d}"
