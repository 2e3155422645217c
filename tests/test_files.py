"""File round trips: CSV and JSON feeds in, wide CSV reports out."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import types as T

from casewatch.sources.files import scan_csv, scan_daily_files, scan_json_rows, scan_wide_csv
from casewatch.sources.reports import publish_wide_csv, read_wide_report

# Made-up place names for the test, chosen for awkward characters.
AWKWARD = ["St. Ville, Nord", 'Quote "Q" Town', "Ñandú Üñ", "aBc", "ABC", "Plain"]


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_scan_csv_reads_blanks_and_nan_as_null(spark, scratch):
    path = os.path.join(scratch, "rates.csv")
    _write(path, 'date,"St. Ville, Nord",Ñandú\n2021-01-01,1.5,NaN\n2021-01-02,,2\n')
    schema = T.StructType(
        [T.StructField("date", T.StringType()), T.StructField("St. Ville, Nord", T.DoubleType()), T.StructField("Ñandú", T.DoubleType())]
    )
    rows = scan_csv(spark, path, schema).orderBy("date").collect()
    assert [tuple(r) for r in rows] == [("2021-01-01", 1.5, None), ("2021-01-02", None, 2.0)]


def test_scan_daily_files_binds_columns_by_name(spark, scratch):
    a = os.path.join(scratch, "01-02-2021.csv")
    b = os.path.join(scratch, "01-03-2021.csv")
    _write(a, "FIPS,Combined_Key,Confirmed\n1001.0,\"X, Y, US\",10\n,\"Z, Y, US\",NaN\n")
    _write(b, "Confirmed,Extra,Combined_Key,FIPS\n12,e,\"X, Y, US\",1001\n")
    cols = {"FIPS": T.DoubleType(), "Combined_Key": T.StringType(), "Confirmed": T.LongType()}
    got = sorted(
        (tuple(r) for r in scan_daily_files(spark, [a, b], cols, header_marker="Combined_Key").collect()),
        key=lambda t: (t[0], t[2]),
    )
    assert got == [
        (dt.date(2021, 1, 2), 1001.0, "X, Y, US", 10),
        (dt.date(2021, 1, 2), None, "Z, Y, US", None),
        (dt.date(2021, 1, 3), 1001.0, "X, Y, US", 12),
    ]


def test_scan_daily_files_fails_on_missing_file(spark, scratch):
    a = os.path.join(scratch, "01-02-2021.csv")
    _write(a, "FIPS,Combined_Key,Confirmed\n1001.0,K,10\n")
    cols = {"FIPS": T.DoubleType(), "Combined_Key": T.StringType(), "Confirmed": T.LongType()}
    with pytest.raises(Exception):
        scan_daily_files(spark, [a, os.path.join(scratch, "01-03-2021.csv")], cols, "Combined_Key").collect()


def test_scan_json_rows(spark, scratch):
    path = os.path.join(scratch, "pop.json")
    # Made-up census rows for the test.
    _write(path, json.dumps([["NAME", "POP", "state", "county"], ["Alder County, Northland", "1000", "01", "001"], ["B", "0", "02", "003"]]))
    rows = sorted(tuple(r) for r in scan_json_rows(spark, path).collect())
    assert rows == [("Alder County, Northland", "1000", "01", "001"), ("B", "0", "02", "003")]


def _report(spark):
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    rows = [(loc, d1, float(i) / 3) for i, loc in enumerate(AWKWARD)] + [("Plain", d2, 1e-5), ("aBc", d2, None)]
    return spark.createDataFrame(rows, "location string, date date, incidence double")


def test_wide_csv_round_trip(spark, scratch):
    report = _report(spark)
    path = os.path.join(scratch, "wide")
    publish_wide_csv(report, path, labels=sorted(AWKWARD + ["Only Old"]))
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0].startswith("date,") and len(lines) == 3
    assert lines[1].startswith("2021-01-01,") and lines[2].startswith("2021-01-02,")
    back = {(r["location"], r["date"]): r["incidence"] for r in read_wide_report(spark, path).collect()}
    for r in report.collect():
        assert back[(r["location"], r["date"])] == r["incidence"]
    assert lines[0].endswith(",Only Old") or ",Only Old," in lines[0]
    assert len(back) == report.count()
    assert back[("aBc", dt.date(2021, 1, 2))] is None
    assert ("ABC", dt.date(2021, 1, 2)) not in back


def test_wide_csv_rejects_repeated_cells(spark, scratch):
    d = dt.date(2021, 1, 1)
    report = spark.createDataFrame([("a", d, 1.0), ("a", d, 2.0)], "location string, date date, incidence double")
    with pytest.raises(Exception):
        publish_wide_csv(report, os.path.join(scratch, "dup"))


def test_read_back_ignores_id(spark, scratch):
    path = os.path.join(scratch, "with_id.csv")
    _write(path, "id,date,World,X,Y\n0,2021-01-01,0.5,\"\",\n1,2021-01-02,0.25,1,2\n")
    got = sorted(tuple(r) for r in read_wide_report(spark, path).collect())
    assert got == [
        ("World", dt.date(2021, 1, 1), 0.5),
        ("World", dt.date(2021, 1, 2), 0.25),
        ("X", dt.date(2021, 1, 1), None),
        ("X", dt.date(2021, 1, 2), 1.0),
        ("Y", dt.date(2021, 1, 2), 2.0),
    ]


def test_wide_csv_exact_text(spark, scratch):
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    report = spark.createDataFrame(
        [("b", d1, 2.0), ("d", d1, None), ("a", d2, 0.5), ("d", d2, 4.0)], "location string, date date, incidence double"
    )
    path = os.path.join(scratch, "exact")
    publish_wide_csv(report, path, labels=["a", "b", "c", "d", "e"])
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    with open(os.path.join(path, part), encoding="utf-8") as f:
        assert f.read().splitlines() == ["date,a,b,c,d,e", '2021-01-01,,2.0,,"",', "2021-01-02,0.5,,,4.0,"]


def test_wide_csv_rejects_label_outside_columns(spark, scratch):
    d = dt.date(2021, 1, 1)
    report = spark.createDataFrame([("a", d, 1.0), ("z", d, 2.0)], "location string, date date, incidence double")
    with pytest.raises(Exception):
        publish_wide_csv(report, os.path.join(scratch, "outside"), labels=["a", "b"])


def test_daily_records_keep_their_text_and_span_lines(spark, scratch):
    """Made-up lines: line breaks within names, outer spaces, empty and missing names, a heading's text as a name."""
    a, b = (os.path.join(scratch, name) for name in ("01-02-2021.csv", "01-03-2021.csv"))
    _write(a, 'FIPS,Admin2,Confirmed\n1,"Two\nlines",10\nNA,"  out ",3\n,"",\n4,,5.0\n')
    _write(b, '﻿Confirmed,More,Admin2,FIPS\n7,"x,y",Admin2,2\n')
    columns = {"FIPS": T.DoubleType(), "Admin2": T.StringType(), "Confirmed": T.LongType()}
    found = {tuple(r)[1:] for r in scan_daily_files(spark, [a, b], columns, "Admin2").collect()}
    assert found == {(1.0, "Two\nlines", 10), (None, "  out ", 3), (None, "", None), (4.0, None, 5), (2.0, "Admin2", 7)}


@pytest.mark.parametrize("cell", ["oops", "1.5", "1d", "--"])
def test_text_that_is_no_number_fails(spark, scratch, cell):
    path = os.path.join(scratch, "01-02-2021.csv")
    _write(path, f"FIPS,Confirmed\n1,{cell}\n")
    with pytest.raises(Exception, match="Confirmed is not a number"):
        scan_daily_files(spark, [path], {"FIPS": T.DoubleType(), "Confirmed": T.LongType()}, "FIPS").collect()


def test_wide_csv_keeps_headers_that_differ_in_case(spark, scratch):
    path = os.path.join(scratch, "wide é %20.csv")
    _write(path, 'date,"St. Ville, Nord",aBc,ABC\n2021-01-01,1.5,NaN,\n2021-01-02,2,3,4\n')
    found = {tuple(r) for r in scan_wide_csv(spark, path, "date", "place", "rate", "rate").collect()}
    first, second = "2021-01-01", "2021-01-02"
    assert found == {(first, "St. Ville, Nord", 1.5), (first, "aBc", None), (first, "ABC", None)} | {
        (second, "St. Ville, Nord", 2.0),
        (second, "aBc", 3.0),
        (second, "ABC", 4.0),
    }
