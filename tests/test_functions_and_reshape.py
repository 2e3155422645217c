"""Scalar helpers, region lookups, ordering and reshaping on small frames
built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casewatch.functions.dates import parse_date, shift_date
from casewatch.functions.expressions import composite_key, location_label, parent_code
from casewatch.operators.joins import lookup_region
from casewatch.operators.order import ordered_positions
from casewatch.operators.reshape import pivot_panel, unpivot_panel


def test_codes_and_labels(spark):
    df = spark.createDataFrame(
        [("01", "001", 1001, "Alder", "North"), ("48", "0000040", 32058, None, "South"), (None, "003", 0, "X", None)],
        "state string, county string, cve bigint, name string, region string",
    )
    got = df.select(
        composite_key("state", "county").alias("key"),
        parent_code("cve").alias("parent"),
        location_label(F.col("name"), ", ", F.col("region"), ", Country").alias("label"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (1001, 1, "Alder, North, Country"),
        (480000040, 32, None),
        (None, 0, None),
    ]


def test_composite_key_rejects_text(spark):
    df = spark.createDataFrame([("0A", "001")], "state string, county string")
    with pytest.raises(Exception):
        df.select(composite_key("state", "county")).collect()


def test_dates(spark):
    df = spark.createDataFrame([("3-1-2021", "03-31-2021")], "dmy string, mdy string")
    got = df.select(
        parse_date("dmy", "d-M-yyyy").alias("a"),
        parse_date("mdy", "MM-dd-yyyy").alias("b"),
        shift_date(parse_date("mdy", "MM-dd-yyyy"), months=1).alias("c"),
        shift_date(parse_date("mdy", "MM-dd-yyyy"), days=30).alias("d"),
    ).collect()[0]
    assert tuple(got) == (dt.date(2021, 1, 3), dt.date(2021, 3, 31), dt.date(2021, 2, 28), dt.date(2021, 3, 1))
    bad = spark.createDataFrame([("2021-13-45",)], "t string")
    assert bad.select(parse_date("t", "yyyy-MM-dd", strict=False)).collect()[0][0] is None
    with pytest.raises(Exception):
        bad.select(parse_date("t", "yyyy-MM-dd")).collect()


def test_lookup_region_names_and_fails_on_unknown(spark):
    catalogue = spark.createDataFrame([(1, "North"), (2, "South")], "code bigint, state string")
    rows = spark.createDataFrame([(1,), (2,), (2,)], "c bigint")
    named = lookup_region(rows, "c", catalogue, "code", "state", "state").orderBy("c").collect()
    assert [r["state"] for r in named] == ["North", "South", "South"]
    unknown = spark.createDataFrame([(1,), (9,)], "c bigint")
    with pytest.raises(Exception):
        lookup_region(unknown, "c", catalogue, "code", "state", "state").collect()


def test_ordered_positions_pin_first(spark):
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    df = spark.createDataFrame(
        [("b", d2), ("World", d2), ("a", d1), ("World", d1), ("b", d1), ("B", d1)], "location string, date date"
    )
    got = ordered_positions(df, "location", "date", first_value="World").orderBy("position").collect()
    assert [(r["position"], r["location"], r["date"]) for r in got] == [
        (1, "World", d1),
        (2, "World", d2),
        (3, "B", d1),
        (4, "a", d1),
        (5, "b", d1),
        (6, "b", d2),
    ]


def test_unpivot_keeps_blank_cells_and_pivot_restores(spark):
    wide = spark.createDataFrame(
        [(dt.date(2021, 1, 1), 1.0, None, 3.0), (dt.date(2021, 1, 2), None, None, 6.0)],
        "date date, `St. A` double, `b` double, `C, d` double",
    )
    long = unpivot_panel(wide, ["date"], ["St. A", "b", "C, d"], "location", "incidence")
    assert long.count() == 6
    assert long.where(F.col("incidence").isNull()).count() == 3
    back = pivot_panel(long, labels=["C, d", "St. A", "b"]).collect()
    assert [tuple(r) for r in back] == [(dt.date(2021, 1, 1), 3.0, 1.0, None), (dt.date(2021, 1, 2), 6.0, None, None)]
